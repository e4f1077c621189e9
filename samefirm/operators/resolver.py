"""End-to-end entity resolution for a corpus: blocking, scoring and match selection."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from samefirm.columns import (
    ANCHOR,
    CANDIDATE,
    CANDIDATE_LIST,
    COUNTRY,
    FEATURES,
    ID,
    MATCH_LIST,
    NORMALIZED_FIELDS,
    PAIR,
    SCORE,
)
from samefirm.functions.measures import SIMILARITIES, Measure, stable_name
from samefirm.functions.phonetics import PhoneticEncoder, metaphone
from samefirm.functions.scores import Weights, resolve_weights
from samefirm.functions.similarity import jaro_winkler
from samefirm.operators.blocking import find_candidates, resolve_word_search
from samefirm.operators.corpus import Corpus
from samefirm.operators.features import JARO_WINKLER_FEATURES, compare_pairs
from samefirm.operators.neighbours import TOP_K
from samefirm.operators.pairs import collect_lists_per_anchor, to_long_format
from samefirm.operators.records import with_country
from samefirm.operators.scoring import (
    score_with_pruning,
    score_with_matcher,
    score_with_rules,
    select_matches,
)
from samefirm.operators.skew import join_many_to_one
from samefirm.operators.totals import sum_by_country
from samefirm.operators.word_search import WordSearch
from samefirm.workspace import checkpoint, materialize

# Slightly above 0.5, because a false positive costs more than a false negative.
THRESHOLD = 0.55

RESULT_COLUMNS = [ANCHOR, "n_candidates", MATCH_LIST]


@dataclass(frozen=True)
class Resolution:
    """The result of a run: its anchors, candidate pairs and matched pairs.

    A candidate's score is null if it was pruned because its upper bound is below the threshold.
    """

    anchors: DataFrame
    candidates: DataFrame
    matches: DataFrame

    @property
    def pair_sets(self) -> dict[str, DataFrame]:
        """The candidate and matched pairs, keyed by id-list column."""
        return {CANDIDATE_LIST: self.candidates, MATCH_LIST: self.matches}

    def lists(self) -> DataFrame:
        """Return one row per anchor with its country, candidate and match lists, and list sizes."""
        return collect_lists_per_anchor(self.anchors, self.pair_sets)

    def candidate_counts(self) -> DataFrame:
        """Return ``n_candidates`` for each anchor with at least one candidate."""
        return self.candidates.groupBy(ANCHOR).agg(count("*").alias("n_candidates"))

    def results(self, as_pairs: bool = False) -> DataFrame:
        """Return one row per anchor with its candidate count and match list.

        With ``as_pairs``, an anchor with several matches gets one row per match.
        """
        if not as_pairs:
            return self.lists().select(*RESULT_COLUMNS)
        match_rows = to_long_format(self.anchors, self.matches, MATCH_LIST)
        with_counts = join_many_to_one(
            match_rows, self.candidate_counts(), [ANCHOR], "left", count_on=self.matches
        )
        return with_counts.fillna(0).select(*RESULT_COLUMNS)

    def pair_rows(self) -> DataFrame:
        """Like :meth:`lists`, but one row per candidate. Matched ids also fill the match column."""
        paired = self.candidates.select(col(ANCHOR).alias(ID)).distinct()
        unpaired = self.anchors.join(paired, ID, "left_anti").selectExpr(
            ID, COUNTRY, "''", "''"
        )
        matched_id_sql = f"if({SCORE} IS NULL, '', {CANDIDATE}) AS {MATCH_LIST}"
        return (
            self.candidates.drop(SCORE)
            .join(self.matches.select(*PAIR, SCORE), PAIR, "left")
            .selectExpr(
                ANCHOR, COUNTRY, f"{CANDIDATE} AS {CANDIDATE_LIST}", matched_id_sql
            )
            .union(unpaired)
        )

    def summary(self) -> DataFrame:
        """Count anchors, candidate pairs and matched anchors, per country and overall."""
        matched_anchors = self.matches.select(COUNTRY, ANCHOR).distinct()
        indicators = (
            self.anchors.selectExpr(COUNTRY, "1 AS anchor", "0 AS pair", "0 AS matched")
            .union(self.candidates.selectExpr(COUNTRY, "0", "1", "0"))
            .union(matched_anchors.selectExpr(COUNTRY, "0", "0", "1"))
        )
        return sum_by_country(
            indicators,
            n_anchors="anchor",
            n_candidate_pairs="pair",
            n_matched_anchors="matched",
        )


@dataclass(frozen=True)
class Resolver:
    """A configurable pipeline that matches anchors to pool records.

    Attributes:
        top_k: Number of nearest neighbours per anchor and pool source.
        threshold: Minimum score for a match.
        max_matches: Optional limit on the number of matches per anchor.
        weights: Optional weights that override those of the rule-based score.
        matcher: Optional trained model that scores pairs instead of the rules.
        approximate: Whether to use approximate nearest-neighbour search, or its settings.
        sounds: Phonetic encoder used for the phonetic key.
        similarity: String similarity measure for names and addresses.
    """

    top_k: int = TOP_K
    threshold: float = THRESHOLD
    max_matches: int | None = None
    weights: Weights | None = None
    matcher: PipelineModel | None = None
    approximate: WordSearch | bool = False
    sounds: PhoneticEncoder = metaphone
    similarity: Measure = jaro_winkler

    def __post_init__(self):
        resolve_weights(self.weights)
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the threshold must lie between 0 and 1, got {self.threshold}"
            )
        if min(self.top_k, self.max_matches or 0) < 0:
            raise ValueError("top_k and max_matches must not be negative")

    def measure_names(self) -> dict[str, str | None]:
        """Return the :func:`stable_name` of the phonetic encoder and the similarity measure."""
        return {
            "sounds": stable_name(self.sounds),
            "similarity": stable_name(self.similarity),
        }

    def settings(self, **extra_settings) -> str:
        """Serialize every setting that can affect results as JSON, to be stored alongside them.

        A trained matcher is identified by its uid. Raises ``ValueError`` if a measure has no
        stable name.
        """
        serializable = self.measure_names()
        if None in serializable.values():
            raise ValueError(
                "results are stored with their measures, so wrap yours in Named"
            )
        search = resolve_word_search(self.approximate)
        serializable |= {
            "weights": resolve_weights(self.weights),
            "matcher": self.matcher and self.matcher.uid,
            "approximate": bool(search) and vars(search),
        }
        return json.dumps(vars(self) | serializable | extra_settings, sort_keys=True)

    def prepare(
        self, sources: Sequence[DataFrame], fields: Collection[str] = NORMALIZED_FIELDS
    ) -> Corpus:
        """Build a corpus from three raw sources, dropping pool records in countries with no anchor.

        The filter is applied before names and addresses are normalized.
        """
        countries = materialize(
            with_country(sources[0]).select(COUNTRY).distinct(), "countries"
        )
        return Corpus.prepare(*sources, fields, self.sounds, countries)

    def block(self, corpus: Corpus) -> DataFrame:
        """Generate and checkpoint the candidate pairs for the corpus."""
        return checkpoint(find_candidates(corpus, self.top_k, self.approximate))

    def score(self, candidates: DataFrame, corpus: Corpus) -> DataFrame:
        """Add features and ``match_score`` to checkpointed candidate pairs."""
        measures = dict.fromkeys(JARO_WINKLER_FEATURES, self.similarity)
        features = compare_pairs(candidates, corpus, measures=measures)
        if self.matcher is not None:
            return score_with_matcher(features, self.matcher)
        return score_with_rules(features, self.weights)

    def resolve(
        self,
        corpus: Corpus,
        candidates: DataFrame | None = None,
        score_all: bool = False,
    ) -> Resolution:
        """Find the matches among ``candidates``, running blocking first if they are not provided.

        Unless ``score_all`` is set, rule-based scoring prunes pairs that cannot match. Pruning
        requires a similarity with a known range, so a custom measure is applied to every pair.
        """
        if candidates is None:
            candidates = self.block(corpus)
        if score_all or self.matcher or self.similarity not in SIMILARITIES.values():
            scored = self.score(candidates, corpus).drop(*FEATURES)
        else:
            pruning_args = self.weights, self.threshold, self.similarity
            scored = score_with_pruning(candidates, corpus, *pruning_args)
        scored = checkpoint(scored)
        matches = select_matches(scored, self.threshold, self.max_matches)
        if self.max_matches is not None:
            matches = checkpoint(matches)
        return Resolution(corpus.anchors, scored, matches)
