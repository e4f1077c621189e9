"""Corpus-wide counts of keys, such as shingles, for each block of documents.

Most keys occur once, and one row per key would make the shuffle many times larger than the text.
Each block therefore pre-aggregates its keys and sends them to their buckets as packed arrays, at
four bytes per key. Buckets return totals only for keys that occur at least twice. Even a hot key
is sent to its bucket only once per block.

In a large corpus, having every block write to every bucket would shrink the arrays to single keys.
In that case intermediate aggregators (relays) each combine a subset of blocks for a range of
buckets and act as a single block. This limits the fan-in and fan-out of blocks, relays and buckets
to about the square root of the number of blocks.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, xxhash64

from samefirm.functions.batches import to_single_batch
from samefirm.functions.ragged import Ragged
from samefirm.llm.documents import partition_count, with_copy_numbers
from samefirm.llm.words import as_binary, as_bytes, is_run_start

BLOCK_BYTES = 3_000_000
KEYS_PER_BUCKET = 1_500_000
# Maximum number of blocks that write directly to buckets. Affects performance, not results.
DIRECT_BLOCKS = 2_048

_GROUPS_PER_TASK = 4
_MOST_TASKS = 1_000_000
_PACKED_SCHEMA = "block long, bucket long, codes binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint16).max


class CorpusCounts(NamedTuple):
    """Corpus-wide counts for the keys of one block.

    Keys are truncated to their leading bits, so about one in 3,000 collides with another. Counts
    saturate at 65,535 but are otherwise never underestimated, and are consistent across blocks.
    """

    codes: np.ndarray
    counts: np.ndarray
    dropped_bits: int

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key."""
        indices = pd.Index(self.codes).get_indexer(keys >> np.uint64(self.dropped_bits))
        return np.append(self.counts, np.uint16(1))[indices]


def map_with_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    map_block: Callable[[pa.RecordBatch, CorpusCounts], pa.Table],
    schema: str,
    bytes_per_key: float,
) -> DataFrame:
    """Count 64-bit keys across all texts, then apply ``map_block`` to each block and its counts.

    Each block has ``doc_id``, ``text`` and ``text_hash``. Both passes reuse one shuffle of the
    texts. ``bytes_per_key`` is the typical amount of text per key and is used to size the buckets.
    """
    texts, n_bytes = with_copy_numbers(texts, BLOCK_BYTES)
    bucket_bits = (
        partition_count(texts, n_bytes / bytes_per_key, KEYS_PER_BUCKET) - 1
    ).bit_length()
    n_blocks = partition_count(texts, n_bytes, BLOCK_BYTES)
    dropped_bits = 32 - bucket_bits
    packer = _CountPacker(32 + (bucket_bits // 2 if n_blocks > DIRECT_BLOCKS else 0))

    def count_keys(block: pa.Table) -> pa.Table:
        keys = extract_keys(block["text"].combine_chunks())
        codes, counts = np.unique(keys >> np.uint64(dropped_bits), return_counts=True)
        return packer.tallies(block["block"][0].as_py(), codes, counts)

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return map_block(
            to_single_batch(block),
            CorpusCounts(*packer.unpack(block_totals)[1:], dropped_bits),
        )

    block_id = pmod(xxhash64("doc_id", "text_hash", "copy"), n_blocks)
    blocks = texts.withColumn("text_hash", xxhash64("text")).withColumn(
        "block", block_id
    )
    by_block = group_round_robin(blocks, "block", n_blocks)
    totals = _lookup_duplicate_totals(
        by_block.applyInArrow(count_keys, _PACKED_SCHEMA), packer, n_blocks, bucket_bits
    )
    cogrouped = by_block.cogroup(group_round_robin(totals, "block", n_blocks))
    return cogrouped.applyInArrow(process_block, schema)


def group_round_robin(rows: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by column ``number``, in [0, ``n_groups``), spreading groups evenly across tasks.

    With so few, large groups, hash partitioning would give some tasks several times their share.
    """
    n_tasks = min(partition_count(rows, n_groups, _GROUPS_PER_TASK), _MOST_TASKS)
    with_task = rows.withColumn("task", (col(number) % n_tasks).cast("int"))
    return with_task.repartitionById(n_tasks, "task").groupBy(number, "task")


class _CountPacker(NamedTuple):
    """Packs counts into rows keyed by ``block`` and ``bucket`` (``code >> bits``)."""

    bits: int = 32

    def tallies(self, block: int, codes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack one block's sorted codes and their counts into one row per bucket."""
        return self.rows(np.full(len(codes), block), codes, counts)

    def rows(
        self, blocks: np.ndarray, codes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack each run of codes with the same block and bucket into one row."""
        buckets = (codes >> np.uint64(self.bits)).view(np.int64)
        run_starts = np.flatnonzero(is_run_start(blocks) | is_run_start(buckets))
        offsets = np.append(run_starts, len(codes))
        counts = np.minimum(counts, _MAX_COUNT)
        columns = {
            "block": blocks[run_starts],
            "bucket": buckets[run_starts],
            "codes": as_binary(Ragged(offsets, codes.astype(self._code_type))),
            "counts": as_binary(Ragged(offsets, counts.astype(np.uint16))),
        }
        return pa.table(columns)

    def unpack(self, packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block, full code and count of every key in the packed rows."""
        batch = to_single_batch(packed)
        codes = as_bytes(batch["codes"])
        counts = as_bytes(batch["counts"])
        high_bits = batch["bucket"].to_numpy().view(np.uint64) << np.uint64(self.bits)
        full_codes = np.repeat(high_bits, counts.lengths // 2) | codes.items.view(
            self._code_type
        )
        blocks = np.repeat(batch["block"].to_numpy(), counts.lengths // 2)
        return blocks, full_codes, counts.items.view(np.uint16)

    @property
    def _code_type(self) -> type:
        return np.uint32 if self.bits == 32 else np.uint64


def _lookup_duplicate_totals(
    tallies: DataFrame, packer: _CountPacker, n_blocks: int, bucket_bits: int
) -> DataFrame:
    """Return corpus-wide totals for the duplicate keys in each row of partial counts."""
    direct_packer = _CountPacker()
    if packer == direct_packer:
        by_bucket = group_round_robin(tallies, "bucket", 1 << bucket_bits)
        return by_bucket.applyInArrow(_repeated_keys, _PACKED_SCHEMA)

    def combine_counts(partials: pa.Table) -> pa.Table:
        _, codes, counts = packer.unpack(partials)
        distinct, key_idx = np.unique(codes, return_inverse=True)
        return direct_packer.tallies(
            partials["relay"][0].as_py(), distinct, np.bincount(key_idx, counts)
        )

    def scatter_totals(partials: pa.Table, relay_totals: pa.Table) -> pa.Table:
        blocks, codes, _ = packer.unpack(partials)
        totals = CorpusCounts(*direct_packer.unpack(relay_totals)[1:], 0).of(codes)
        return packer.rows(*(column[totals > 1] for column in (blocks, codes, totals)))

    n_ranges = 1 << (bucket_bits + direct_packer.bits - packer.bits)
    n_relays = n_ranges * math.ceil(n_blocks / n_ranges)
    relay_id = col("block") - col("block") % n_ranges + col("bucket")
    by_relay = group_round_robin(
        tallies.withColumn("relay", relay_id), "relay", n_relays
    )
    totals = _lookup_duplicate_totals(
        by_relay.applyInArrow(combine_counts, _PACKED_SCHEMA),
        direct_packer,
        n_relays,
        bucket_bits,
    )
    cogrouped = by_relay.cogroup(group_round_robin(totals, "block", n_relays))
    return cogrouped.applyInArrow(scatter_totals, _PACKED_SCHEMA)


def _repeated_keys(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the totals of each block's duplicate keys."""
    blocks, codes, counts = _CountPacker().unpack(tallies)
    key_idx, _ = pd.factorize(codes.astype(np.uint32))
    totals = np.bincount(key_idx, counts)[key_idx]
    return _CountPacker().rows(
        *(column[totals > 1] for column in (blocks, codes, totals))
    )
