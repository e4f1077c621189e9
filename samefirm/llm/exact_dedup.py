"""Exact deduplication using a digest index that supports inserts and deletes.

The index is sharded by digest. Each shard has a cuckoo filter (two to four bytes per text) and
entries holding the full SHA-256 of each normalized text. A digest that misses the filter is new
and needs no entry lookup; a hit is verified against the entries in its bucket. A filter that
overflows is rebuilt from the entries at twice the size. Before any document is dropped, the
normalized texts of the hits are also grouped by digest and compared to detect hash collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from samefirm.llm.cuckoo import CuckooFilter
from samefirm.llm.documents import (
    select_id_and_text,
    filter_kept_documents,
    partition_count,
    staged,
)
from samefirm.llm.words import as_bytes, is_run_start
from samefirm.operators.skew import fits_broadcast, join_many_to_one
from samefirm.workspace import materialize, materialize_split

DIGESTS_PER_SHARD = 250_000
# Number of batches (waves) in which documents are inserted. Duplicates within a wave are aggregated
# before the shuffle, so a shard receives at most this many rows per text, however frequent it is.
WAVES = 16

_ENTRY_SCHEMA = (
    "digest binary, keep_id long, keep_chars long, keep_row long, group_size long"
)
_FILTER_SCHEMA = "shard long, slots binary"
_SURVIVOR_SORT_KEYS = [
    ("keep_chars", "descending"),
    ("keep_id", "ascending"),
    ("keep_row", "ascending"),
]


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements avoid decoding the text for a regex."""
    for char in " \t\n\v\f\r":
        text = replace(text, lit(char))
    return text


def content_digest(content: Column) -> Column:
    """Return the SHA-256 digest of ``content`` as a binary column."""
    return unhex(sha2(content, 256))


def digest_documents(documents: DataFrame) -> DataFrame:
    """Compute each document's digest and metadata, materialized so that ``row_no`` is stable."""
    digests = select_id_and_text(documents).select(
        "doc_id",
        content_digest(remove_whitespace(col("text"))).alias("digest"),
        length("text").cast("long").alias("n_chars"),
        xxhash64("text").alias("text_hash"),
        monotonically_increasing_id().alias("row_no"),
    )
    return materialize(digests, "digests")


@dataclass(frozen=True)
class DigestIndex:
    """Maps each digest in a corpus to its surviving document and duplicate group size.

    The index is immutable: :meth:`insert` and :meth:`delete` materialize and return a new one.
    """

    filters: DataFrame
    entries: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int = 1) -> "DigestIndex":
        """Create an empty index. Shards are added as it grows."""
        return cls(
            spark.createDataFrame([], _FILTER_SCHEMA),
            spark.createDataFrame([], _ENTRY_SCHEMA),
            n_shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by :meth:`save`."""
        return cls(
            spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters"),
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries"),
            spark.read.parquet(f"{path}/layout").first().n_shards,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that a later run can resume from it."""
        self.filters.write.parquet(f"{path}/filters")
        self.entries.write.parquet(f"{path}/entries")
        layout = self.filters.sparkSession.range(1).select(
            lit(self.n_shards).alias("n_shards")
        )
        layout.write.parquet(f"{path}/layout")

    def insert(
        self, digests: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DigestIndex":
        """Upsert the output of :func:`digest_documents`. A longer duplicate becomes the survivor."""
        survivor = expr(
            "min(struct(-n_chars, doc_id IS NULL, doc_id, row_no, n_chars)) AS best"
        )
        incoming = (
            digests.groupBy("digest", pmod(xxhash64("row_no"), WAVES).alias("wave"))
            .agg(survivor, count("*").alias("group_size"))
            .select(
                "digest",
                "best.doc_id",
                "best.n_chars",
                "best.row_no",
                "group_size",
                "wave",
            )
        )
        rows = self.entries.withColumn("wave", lit(-1)).union(incoming)
        required_shards = partition_count(
            digests, self.entries.count() + digests.count(), digests_per_shard
        )
        target = self
        if required_shards > self.n_shards:
            target = DigestIndex.empty(
                digests.sparkSession, max(required_shards, 2 * self.n_shards)
            )
        return target._rewritten(rows, _insert_into_shard)

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Remove each ``digest`` so that its text counts as new again. Unknown digests are ignored."""
        to_delete = self.lookup(digests).select("digest", lit(True).alias("doomed"))
        return self._rewritten(
            self.entries.join(to_delete, "digest", "left"), _delete_from_shard
        )

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return the entry for each distinct ``digest`` found in the index."""
        lookup_keys = digests.select("digest").dropna().distinct()
        hits = self._with_filters(lookup_keys).applyInArrow(
            _filter_hits, "digest binary"
        )
        return hits.join(self.entries, "digest")

    def _with_filters(self, rows: DataFrame) -> PandasCogroupedOps:
        sharded = rows.withColumn("shard", pmod(xxhash64("digest"), self.n_shards))
        return sharded.groupBy("shard").cogroup(self.filters.groupBy("shard"))

    def _rewritten(self, rows: DataFrame, update_shard) -> "DigestIndex":
        entry_columns = self.entries.columns

        def rewrite_shard(
            shard_key: tuple, shard_rows: pa.Table, filters: pa.Table
        ) -> pa.Table:
            cuckoo, entries = update_shard(shard_rows, filters)
            filter_row = pa.table(
                {"shard": [shard_key[0].as_py()], "slots": [cuckoo.to_bytes()]}
            )
            tables = [filter_row, entries.select(entry_columns)]
            return pa.concat_tables(tables, promote_options="default")

        state = self._with_filters(rows).applyInArrow(
            rewrite_shard, f"{_FILTER_SCHEMA}, {_ENTRY_SCHEMA}"
        )
        filters, entries = materialize_split(
            state, col("slots").isNotNull(), "digest-index"
        )
        return DigestIndex(
            filters.select("shard", "slots"),
            entries.select(*entry_columns),
            self.n_shards,
        )


def find_duplicates(documents: DataFrame, compare_contents: bool = True) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``text_hash`` per row.

    Texts are duplicates if they are equal after removing ASCII whitespace, so null, empty and blank
    texts form one group. The row with the most code points is kept, with ties broken by smallest id
    (nulls last). Repeated rows all count towards ``group_size``, and exactly one row per group is
    kept. Texts are hashed and compared in full, regardless of length.

    Raises ``ValueError`` on a digest collision. Setting ``compare_contents=False`` skips this
    check, which avoids a second scan of the texts.
    """
    digests = digest_documents(documents)
    index = DigestIndex.empty(documents.sparkSession).insert(digests)
    groups = materialize(index.lookup(digests).where("group_size > 1"), "copy-groups")
    if compare_contents:
        _check_digest_collisions(
            documents, join_many_to_one(digests, groups, ["digest"], "left_semi")
        )
    return join_many_to_one(digests, groups, ["digest"], "left").selectExpr(
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(row_no = keep_row, true) AS kept",
        "digest",
        "text_hash",
    )


def drop_duplicates(documents: DataFrame, compare_contents: bool = True) -> DataFrame:
    """Return the documents kept by :func:`find_duplicates`, with all their columns."""
    return filter_kept_documents(
        documents, find_duplicates(documents, compare_contents)
    )


def _check_digest_collisions(documents: DataFrame, hits: DataFrame) -> None:
    """Raise if any digest in ``hits`` maps to more than one normalized text.

    Identical texts are deduplicated map-side, so no task receives an entire duplicate group.
    """
    hit_hashes = staged(hits.select("text_hash").distinct(), "hit-texts")
    texts = select_id_and_text(documents).select(
        "text", xxhash64("text").alias("text_hash")
    )
    if fits_broadcast(hit_hashes):
        hit_hashes = broadcast(hit_hashes)
    else:
        texts = texts.groupBy("text_hash").agg(collect_set("text").alias("texts"))
        texts = texts.select("text_hash", explode("texts").alias("text"))
    content_counts = (
        texts.join(hit_hashes, "text_hash", "left_semi")
        .select(remove_whitespace(col("text")).alias("content"))
        .distinct()
        .groupBy(content_digest(col("content")).alias("digest"))
        .count()
    )
    if collision := staged(content_counts.where("count > 1"), "digest-clashes").first():
        raise ValueError(f"different texts have the digest {collision.digest.hex()}")


def _filter_keys(rows: pa.Table) -> np.ndarray:
    """Return the first eight bytes of each digest as its cuckoo filter key."""
    return as_bytes(rows["digest"].combine_chunks()).items.view("<u8")[::4]


def _filter_hits(asked: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters):
        return asked.select(["digest"]).slice(0, 0)
    cuckoo = CuckooFilter.from_bytes(filters["slots"][0].as_py())
    return asked.select(["digest"]).filter(cuckoo.contains(_filter_keys(asked)))


def _insert_into_shard(
    rows: pa.Table, filters: pa.Table
) -> tuple[CuckooFilter, pa.Table]:
    """Insert incoming rows into a shard one wave at a time. Wave -1 holds the existing entries."""
    waves, keys, digests = rows["wave"].to_numpy(), _filter_keys(rows), rows["digest"]
    indexed_rows = np.flatnonzero(waves < 0)
    if len(filters):
        cuckoo = CuckooFilter.from_bytes(filters["slots"][0].as_py())
    else:
        cuckoo = CuckooFilter.holding(keys[indexed_rows])

    def add_to_filter(new_rows: np.ndarray) -> None:
        nonlocal cuckoo, indexed_rows
        indexed_rows = np.append(indexed_rows, new_rows)
        if not cuckoo.insert(keys[new_rows]):
            cuckoo = CuckooFilter.holding(keys[indexed_rows], 2 * len(cuckoo.slots))

    is_hit = np.zeros(len(rows), bool)
    for wave in range(WAVES):
        incoming = np.flatnonzero(waves == wave)
        is_hit[incoming] = cuckoo.contains(keys[incoming])
        add_to_filter(incoming[~is_hit[incoming]])

    hits, entry_ids = np.flatnonzero(is_hit), np.arange(len(rows))
    in_hit_buckets = indexed_rows[cuckoo.share_buckets(keys[indexed_rows], keys[hits])]
    candidates = np.append(in_hit_buckets, hits)
    entry_ids[hits] = candidates[
        pc.index_in(digests.take(hits), digests.take(candidates)).to_numpy()
    ]
    add_to_filter(hits[entry_ids[hits] == hits])

    ranked = rows.append_column("entry", [entry_ids]).sort_by(
        [("entry", "ascending"), *_SURVIVOR_SORT_KEYS]
    )
    survivors = np.flatnonzero(is_run_start(ranked["entry"].to_numpy()))
    group_sizes = np.add.reduceat(ranked["group_size"].to_numpy(), survivors)
    return cuckoo, ranked.take(survivors).drop_columns("group_size").append_column(
        "group_size", [group_sizes]
    )


def _delete_from_shard(
    entries: pa.Table, filters: pa.Table
) -> tuple[CuckooFilter, pa.Table]:
    cuckoo = CuckooFilter.from_bytes(filters["slots"][0].as_py())
    cuckoo.delete(_filter_keys(entries.filter(entries["doomed"].is_valid())))
    return cuckoo, entries.filter(entries["doomed"].is_null())
