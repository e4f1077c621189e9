"""Normalized input records for a record linkage run."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from samefirm.columns import (
    ANCHOR_SOURCE,
    COUNTRY,
    NORMALIZED_FIELDS,
    POOL_SOURCES,
    SOURCE,
)
from samefirm.functions.phonetics import PhoneticEncoder, metaphone
from samefirm.operators.records import (
    filter_by_countries,
    normalize_records,
    union_sources,
)
from samefirm.operators.skew import broadcast_if_small
from samefirm.operators.tfidf import TfidfModel
from samefirm.workspace import materialize_split


class Corpus:
    """Normalized anchors and pool records, with the TF-IDF model shared by blocking and scoring.

    Both DataFrames are read many times, so they should be materialized.
    """

    def __init__(
        self, anchors: DataFrame, pool: DataFrame, model: TfidfModel | None = None
    ):
        self.anchors = anchors
        self.pool = pool
        self._model = model

    @classmethod
    def prepare(
        cls,
        source1: DataFrame,
        source2: DataFrame,
        source3: DataFrame,
        fields: Collection[str] = NORMALIZED_FIELDS,
        sounds: PhoneticEncoder = metaphone,
        countries: DataFrame | None = None,
    ) -> "Corpus":
        """Normalize three raw sources in one pass and materialize the result.

        Only the country and ``fields`` are computed. If ``countries`` is given, records are first
        filtered to those countries. ``sounds`` encodes the tokens of the phonetic key.
        """
        sources = dict(zip((ANCHOR_SOURCE, *POOL_SOURCES), (source1, source2, source3)))
        unused_fields = [
            name for name in NORMALIZED_FIELDS if name not in (COUNTRY, *fields)
        ]
        raw = union_sources(sources)
        if countries is not None:
            raw = filter_by_countries(raw, countries)
        records = normalize_records(raw, sounds=sounds).drop(*unused_fields)
        return cls(*materialize_split(records, col(SOURCE) == ANCHOR_SOURCE, "records"))

    @property
    def model(self) -> TfidfModel:
        """The n-gram TF-IDF model, fitted lazily on the whole pool."""
        if self._model is None:
            self._model = TfidfModel.fit(self.pool)
        return self._model

    def where(self, condition: Column) -> "Corpus":
        """Filter the corpus by a country predicate, which is pushed down to the scans."""
        return Corpus(
            self.anchors.where(condition), self.pool.where(condition), self._model
        )

    def within(self, countries: DataFrame) -> "Corpus":
        """Filter to the given distinct countries, which resolve the same as in the full corpus."""
        country_keys = broadcast_if_small(countries.select(COUNTRY))
        anchors = self.anchors.join(country_keys, COUNTRY, "left_semi")
        return Corpus(
            anchors, self.pool.join(country_keys, COUNTRY, "left_semi"), self._model
        )
