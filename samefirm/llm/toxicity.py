"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

The CRF is trained on tagged tokens. When only document labels are available, tags are derived from
cues: words or stems that are significantly more frequent in toxic documents. Cues are tagged in
toxic documents and left untagged in clean ones.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, log, pmod, when, xxhash64

from samefirm.functions.batches import to_single_batch, rebatch_by_size
from samefirm.functions.ragged import Ragged, spans, sum_runs
from samefirm.llm.crf import ChainCrf
from samefirm.llm.documents import (
    SLICE_BYTES,
    balanced_sample,
    select_id_and_text,
    staged,
    text_udf,
)
from samefirm.llm.fitting import fit_logistic, sigmoid
from samefirm.llm.words import (
    Words,
    as_binary,
    as_bytes,
    as_lists,
    hash_spans,
    hash_windows,
    is_ascii_letter,
)

THRESHOLD = 0.3
# A token's features are the token itself and its stems (prefixes) of these byte lengths.
STEM_BYTES = (4, 6)
# Minimum ratio of a cue's relative frequency in toxic documents to that in clean documents.
MIN_CUE_LIFT = 5
# Within a document, a word counts once and a stem counts once per distinct word, up to this limit.
WORDS_PER_STEM = 3
CUE_SEARCH_ITERATIONS = 2
SNIPPET_TOKENS = 32

_PREDICTION_SCHEMA = "score double, toxic_share double, peak double, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A token ``tagger`` and a logistic ``calibration`` that maps its marginals to a score."""

    tagger: ChainCrf
    calibration: tuple[float, float, float] = (4.0, 4.0, -6.0)

    @classmethod
    def from_tagged_tokens(
        cls, sequences: DataFrame, max_sequences: int = 12_000
    ) -> "ToxicityModel":
        """Train on at most ``max_sequences`` rows, each with about a sentence of ``tokens`` and
        matching boolean ``tags``. If no token is tagged, the model flags nothing as toxic.
        """
        valid_df = sequences.select("tokens", "tags").where("size(tokens) = size(tags)")
        sampled_df = valid_df.orderBy(xxhash64("tokens", "tags")).limit(max_sequences)
        sample = to_single_batch(sampled_df.toArrow())
        text = as_bytes(pc.utf8_lower(sample["tokens"].flatten().fill_null("")))
        offsets = np.append(0, sample["tokens"].value_lengths().to_numpy().cumsum())
        features = _hash_token_features(
            Words(text, offsets, text.offsets[:-1], text.offsets[1:])
        )
        tags = sample["tags"].flatten().fill_null(False).to_numpy(zero_copy_only=False)
        return cls(ChainCrf.fit(features, tags))

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_snippets: int = 12_000,
        calibration_fraction: float = 0.25,
    ) -> "ToxicityModel":
        """Train on at most ``max_documents`` documents from ``labels`` (``doc_id``, ``toxic``).

        ``calibration_fraction`` of them are held out to calibrate the score, which would be
        overconfident on the tagger's training data. The rest are split in full into snippets, and
        the tagger trains on at most ``max_snippets``: half with a cue and half without.

        Null labels are ignored, and a document is toxic if any of its labels is. Exact and most
        near duplicates count once, or every rare word in a heavily duplicated text would be a cue.
        """
        doc_labels = labels.select(
            "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
        ).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        sampled_labels = balanced_sample(doc_labels, "toxic", "doc_id", max_documents)
        sample = staged(
            select_id_and_text(documents)
            .join(broadcast(sampled_labels), "doc_id")
            .withColumn("family", text_udf(_min_shingle_hash, "long"))
            .groupBy("family", "toxic")
            .agg(F.min("text").alias("text")),
            "labelled-sample",
        )
        is_holdout = pmod(xxhash64("family"), 1_000) < 1_000 * calibration_fraction
        train_df, cues = sample.where(~is_holdout), np.empty(0, np.uint64)
        for _ in range(CUE_SEARCH_ITERATIONS):
            cues = _expand_cues(train_df, cues)
        snippets = train_df.mapInArrow(
            lambda batches: _iter_tagged_snippets(batches, cues),
            "tokens array<string>, tags array<boolean>, has_cue boolean",
        )
        snippets = staged(
            snippets.withColumn("draw", xxhash64("tokens", "tags")), "snippets"
        )
        sampled_snippets = balanced_sample(snippets, "has_cue", "draw", max_snippets)
        model = cls.from_tagged_tokens(sampled_snippets, max_snippets)
        return model.calibrated(sample.where(is_holdout), max_documents)

    def calibrated(
        self, labelled: DataFrame, max_documents: int = 10_000
    ) -> "ToxicityModel":
        """Return a model calibrated on at most ``max_documents`` rows of ``text`` and ``toxic``.

        The calibration is unchanged unless both classes are present.
        """
        predictions = labelled.where("toxic IS NOT NULL").select(
            xxhash64("text").alias("draw"), "toxic", self.assessment().alias("found")
        )
        features = predictions.select(
            "draw", "toxic", "found.toxic_share", "found.peak"
        )
        sample = features.orderBy("draw", "toxic").limit(max_documents).toArrow()
        _, is_toxic, mean_probs, max_probs = (
            column.to_numpy() for column in sample.columns
        )
        if is_toxic.all() or not is_toxic.any():
            return self
        return ToxicityModel(
            self.tagger,
            tuple(
                fit_logistic(_build_document_features(mean_probs, max_probs), is_toxic)
            ),
        )

    def assessment(self) -> Column:
        """Score ``text``, returning a struct of ``score``, ``toxic_share``, ``peak``, ``spans``."""
        return text_udf(self._assess, _PREDICTION_SCHEMA)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``toxic_share``, ``peak`` and ``spans`` for each row.

        The score is computed from ``toxic_share`` and ``peak``, the mean and maximum token
        marginals. ``spans`` are runs of tokens with a marginal above 0.5, as end-exclusive code
        point ranges. Null text scores like text without toxic tokens, and each text is tagged as
        one sequence regardless of length. Duplicate rows get identical results.
        """
        predictions = documents.select("doc_id", self.assessment().alias("found"))
        return predictions.select("doc_id", "found.*")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns."""
        return documents.where(self.assessment()["score"] < threshold)

    def _assess(self, texts: pa.Array) -> pa.Array:
        tokens = _tokens(texts)
        features = _hash_token_features(tokens)
        marginals = self.tagger.marginals(features)
        mean_probs = sum_runs(marginals, features.lengths) / np.maximum(
            features.lengths, 1
        )
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, features.row_of_item(), marginals)
        scores = sigmoid(
            _build_document_features(mean_probs, max_probs) @ self.calibration[:-1]
            + self.calibration[-1]
        )
        return pa.StructArray.from_arrays(
            [scores, mean_probs, max_probs, tokens.passages(marginals > 0.5)],
            ["score", "toxic_share", "peak", "spans"],
        )


def _build_document_features(
    mean_probs: np.ndarray, max_probs: np.ndarray
) -> np.ndarray:
    return np.column_stack([np.log1p(100 * mean_probs), max_probs])


def _tokens(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric runs; non-ASCII counts as letters, except common symbols."""
    text = as_bytes(pc.utf8_lower(texts))
    data = text.items
    in_token = is_ascii_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    # UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF.
    for lead, length in ((0xC2, 2), (0xE2, 3)):
        in_token[np.flatnonzero(data == lead)[:, None] + np.arange(length)] = False
    return Words.from_mask(text, in_token)


def _hash_token_features(tokens: Words) -> Ragged:
    """Return one row of feature hashes per token."""
    lengths = tokens.ends - tokens.starts
    span_lengths = [
        lengths,
        *(np.minimum(lengths, stem_bytes) for stem_bytes in STEM_BYTES),
    ]
    hashes = np.column_stack(
        [hash_spans(tokens.text.items, tokens.starts, n) for n in span_lengths]
    )
    return Ragged(
        tokens.offsets, hashes + np.arange(len(span_lengths), dtype=np.uint64)
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over five-token shingles, which near duplicates usually share."""
    text = as_bytes(texts)
    words = _tokens(texts).hashes()
    min_hashes = hash_spans(text.items, text.offsets[:-1], text.lengths)
    shingles = hash_windows(words.items, 5)
    for row in np.flatnonzero(words.lengths > SNIPPET_TOKENS):
        min_hashes[row] = shingles[
            words.offsets[row] : words.offsets[row + 1] - 4
        ].min()
    return pa.array(min_hashes.view(np.int64))


def _expand_cues(sample: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Return ``cues`` plus the features overrepresented in toxic documents that have no cue yet.

    Uses a likelihood-ratio test against the clean documents, corrected for multiple testing. Lift
    is computed over all toxic documents, or features could qualify just by belonging to the
    language of the remaining ones.
    """
    groups = ("toxic", "unexplained", "clean")
    partial_counts = sample.mapInArrow(
        lambda batches: _count_features(batches, cues),
        "feature long, toxic long, unexplained long, clean long",
    )
    counts = partial_counts.groupBy("feature").sum(*groups).toDF("feature", *groups)
    counts = staged(counts.where("toxic + clean > 2"), "feature-counts")
    n_toxic, n_unexplained, n_clean, n_tests = counts.agg(
        *map(F.sum, groups), count("*")
    ).first()
    if not n_unexplained or not n_clean:
        return cues

    def llr_term(group: str, total: int) -> Column:
        expected = (col("unexplained") + col("clean")) * (
            total / (n_unexplained + n_clean)
        )
        return when(col(group) > 0, col(group) * log(col(group) / expected)).otherwise(
            0
        )

    new_cues = (
        counts.where(col("toxic") / n_toxic >= MIN_CUE_LIFT * col("clean") / n_clean)
        .where(col("toxic") > WORDS_PER_STEM)
        .withColumn(
            "evidence",
            llr_term("unexplained", n_unexplained) + llr_term("clean", n_clean),
        )
        .where(col("evidence") >= math.log(n_tests / 3))
        .select("feature")
    )
    return np.union1d(cues, new_cues.toArrow()["feature"].to_numpy().view(np.uint64))


def _is_cue(features: Ragged, cues: np.ndarray) -> np.ndarray:
    return np.any(
        [pd.Index(cues).get_indexer(hashes) >= 0 for hashes in features.items.T], axis=0
    )


def _count_features(
    batches: Iterable[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch feature counts for toxic, unexplained (toxic, no cue) and clean documents."""
    for batch in rebatch_by_size(batches, SLICE_BYTES):
        features = _hash_token_features(_tokens(batch["text"]))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        has_cue = sum_runs(_is_cue(features, cues), features.lengths) > 0
        group_masks = {
            "toxic": is_toxic,
            "unexplained": is_toxic & ~has_cue,
            "clean": ~is_toxic,
        }

        codes, unique_features = pd.factorize(features.items.ravel())
        keys = (
            codes.reshape(features.items.shape) * len(batch)
            + features.row_of_item()[:, None]
        )
        keys, n_words = np.unique(
            keys[~pd.Index(keys[:, 0]).duplicated()], return_counts=True
        )
        codes, rows = np.divmod(
            np.repeat(keys, n_words.clip(max=WORDS_PER_STEM)), len(batch)
        )
        counts = {
            group: np.bincount(codes[mask[rows]], minlength=len(unique_features))
            for group, mask in group_masks.items()
        }
        yield pa.record_batch({"feature": unique_features.view(np.int64), **counts})


def _iter_tagged_snippets(
    batches: Iterable[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split texts into consecutive snippets and yield their tokens and tags."""
    for batch in rebatch_by_size(batches, SLICE_BYTES):
        tokens = _tokens(batch["text"])
        features = _hash_token_features(tokens)
        rows = features.row_of_item()
        is_cue = _is_cue(features, cues)
        tags = is_cue & batch["toxic"].to_numpy(zero_copy_only=False)[rows]

        is_start = (np.arange(len(rows)) - tokens.offsets[rows]) % SNIPPET_TOKENS == 0
        offsets = np.append(np.flatnonzero(is_start), len(rows))
        lengths = tokens.ends - tokens.starts
        token_bytes = Ragged.from_lengths(
            lengths, tokens.text.items[spans(tokens.starts, lengths)]
        )
        yield pa.record_batch(
            {
                "tokens": as_lists(
                    Ragged(offsets, as_binary(token_bytes).cast(pa.string()))
                ),
                "tags": as_lists(Ragged(offsets, tags)),
                "has_cue": sum_runs(is_cue, np.diff(offsets)) > 0,
            }
        )
