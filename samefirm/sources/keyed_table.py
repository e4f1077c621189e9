"""Upserts and deletes on plain Parquet, for clusters without a transactional table format."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from samefirm import filesystem
from samefirm.operators.skew import join_many_to_one

MERGES_PER_COMPACTION = 8


class _Part(NamedTuple):
    """A Parquet folder of the table and the number of merges it contains (0 for the snapshot)."""

    folder: str
    n_merges: int


class KeyedTable:
    """A merge-on-read table stored as a full snapshot plus deltas, one Parquet folder each.

    A merge writes only the changed rows. Whenever ``merges_per_digest`` deltas contain the same
    number of merges, they are compacted into one. After n merges, a row has therefore been
    rewritten about log n times and a reader opens about log n folders. Each commit records the
    active folders in a commit log, which avoids listing the table's history.

    Folders are immutable and a commit is visible only once complete, so a failed write leaves the
    previous version readable. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merges_per_digest: int = MERGES_PER_COMPACTION,
    ):
        if merges_per_digest < 2:
            raise ValueError("a digest must fold at least two merges")
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.merges_per_digest = merges_per_digest

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._current_parts())

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema).limit(0))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if necessary."""
        self._commit([], rows, n_merges=0)

    def merge(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert by key: delete the existing rows for keys in ``rows`` or ``removed``, then add ``rows``.

        A key may have multiple rows. Merges are idempotent. The first merge creates the table if
        it does not exist.
        """
        parts = self._current_parts()
        if not parts:
            self.replace(rows)
            return
        changes = rows.withColumn("_is_row", lit(True))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*self.key), allowMissingColumns=True
            )
        parts = self._commit(parts, changes, n_merges=1)
        fan_in = self.merges_per_digest
        while len(parts) > fan_in and parts[-fan_in].n_merges == parts[-1].n_merges:
            compacted_df = self._net_effect(self._read_parts(parts[-fan_in:]))
            parts = self._commit(
                parts[:-fan_in], compacted_df, fan_in * parts[-1].n_merges
            )

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        parts = self._current_parts()
        if not parts:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        snapshot = self._read_parts(parts[:1]).drop("_version")
        if len(parts) == 1:
            return snapshot
        changes = self._read_parts(parts[1:])
        unchanged_df = join_many_to_one(
            snapshot, changes.select(*self.key).distinct(), self.key, "left_anti"
        )
        upserted_df = self._net_effect(changes).where("_is_row")
        return unchanged_df.select(*snapshot.columns).union(
            upserted_df.select(*snapshot.columns)
        )

    def compact(self) -> None:
        """Rewrite the table as one snapshot, after which its older data folders can be expired."""
        self.replace(self.read())

    def _net_effect(self, changes: DataFrame) -> DataFrame:
        """Return the rows or tombstone from the latest version of each key."""
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        return join_many_to_one(
            changes, latest_versions, latest_versions.columns, "left_semi"
        )

    def _read_parts(self, parts: Sequence[_Part]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.path}/{part.folder}" for part in parts)
        )

    def _log_entry(self, version: int) -> str:
        return filesystem.version_folder(f"{self.path}/_log", version, "commit")

    def _current_parts(self) -> list[_Part]:
        """Return the parts in the latest completed commit: the snapshot, then the deltas."""
        for version in range(
            filesystem.find_last_sequence_number(self.spark, self._log_entry), 0, -1
        ):
            commit_path = self._log_entry(version)
            if filesystem.is_complete(self.spark, commit_path):
                manifest = json.loads(
                    filesystem.read_text(self.spark, f"{commit_path}/parts.json")
                )
                return [_Part(*part) for part in manifest]
        return []

    def _commit(
        self, retained_parts: Sequence[_Part], rows: DataFrame, n_merges: int
    ) -> list[_Part]:
        """Write ``rows`` as a new part and commit it with ``retained_parts`` as the next version."""
        version = 1 + filesystem.find_last_sequence_number(self.spark, self._log_entry)
        folder = filesystem.version_folder("data", version, uuid.uuid4().hex)
        rows.withColumn("_version", lit(version)).write.parquet(f"{self.path}/{folder}")
        parts = [*retained_parts, _Part(folder, n_merges)]
        commit_path = self._log_entry(version)
        filesystem.write_text(
            self.spark, f"{commit_path}/parts.json", json.dumps(parts)
        )
        filesystem.mark_complete(self.spark, commit_path)
        return parts
