"""Access to the tables of a dataset directory and to intermediate results shared by queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import ANCHOR_SOURCE, FEATURES, NORMALIZED_FIELDS, POOL_SOURCES
from samefirm.operators.corpus import Corpus
from samefirm.operators.features import compare_pairs
from samefirm.operators.labels import label_pairs, parse_truth
from samefirm.operators.pairs import extract_usable_pairs
from samefirm.operators.records import normalize_records, union_sources
from samefirm.operators.scoring import score_with_rules
from samefirm.sources.inputs import Sources

LABELLED = "train"
UNLABELLED = "test"
ALL_SOURCES = (ANCHOR_SOURCE, *POOL_SOURCES)


class Dataset:
    """One split of the sources, labelled or unlabelled, in a directory of Parquet tables.

    The directory contains ``<family>_source1`` to ``3`` and, where a query requires them,
    ``train_ground_truth``, ``proposed_candidates``, ``source_file_lines``, ``pool_changes``,
    ``term_rules`` and ``weight_profiles``, each as ``<name>.parquet``. ``fields`` are the
    normalized fields that a query needs in the corpus besides the country.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        family: str = LABELLED,
        fields: Sequence[str] = NORMALIZED_FIELDS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.family = family
        self.fields = fields

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table from the dataset directory, unmodified."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def raw(self, *sources: str) -> dict[str, DataFrame]:
        """Return the raw tables of the given sources, keyed by source name (e.g. ``"S2"``)."""
        return {
            source: self.table(f"{self.family}_source{source[1:]}")
            for source in sources
        }

    def records(self, *sources: str) -> DataFrame:
        """Return the distinct raw records of the given sources."""
        return union_sources(self.raw(*sources))

    def normalized(self, *sources: str) -> DataFrame:
        """Return the sources' normalized records, unmaterialized so unused fields are pruned."""
        return normalize_records(self.records(*sources))

    @cached_property
    def sources(self) -> Sources:
        """The three raw tables, bundled as job input."""
        return Sources(*self.raw(*ALL_SOURCES).values())

    @cached_property
    def corpus(self) -> Corpus:
        """All records, normalized and materialized."""
        return Corpus.prepare(*self.sources, self.fields)

    @cached_property
    def label_file(self) -> DataFrame:
        """The unparsed ground-truth match lists."""
        return self.table(f"{self.family}_ground_truth")

    @cached_property
    def truth(self) -> DataFrame:
        """The ground-truth pairs."""
        return parse_truth(self.label_file)

    @cached_property
    def candidate_file(self) -> DataFrame:
        """The unparsed, externally proposed candidate lists."""
        return self.table("proposed_candidates")

    @cached_property
    def changes(self) -> DataFrame:
        """The change feed for the unlabelled pool."""
        return self.table("pool_changes")

    @cached_property
    def pairs(self) -> DataFrame:
        """The proposed candidate pairs whose records exist and share a country."""
        return extract_usable_pairs(self.candidate_file, self.corpus)

    def compared(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Return the candidate pairs with the requested features (all by default)."""
        return compare_pairs(self.pairs, self.corpus, features)

    def scored(self) -> DataFrame:
        """Return the candidate pairs with their features and rule score."""
        return score_with_rules(self.compared())

    def labelled(self) -> DataFrame:
        """Return the candidate pairs with their features, rule score and label."""
        return label_pairs(self.scored(), self.truth)
