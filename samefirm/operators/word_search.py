"""Approximate nearest neighbour search whose cost per anchor is independent of the pool size.

Similar texts share either a rare word or several common ones. Each text is therefore indexed under
a few *chains*: one of its words, followed by its next more frequent words. When sorted by chain,
texts that share more of those words end up closer together.

1. Every anchor and pool record is indexed, with a SimHash sketch of its vector instead of its text.
2. For each of its chains, an anchor is compared by sketch with a fixed-size *window* of adjacent
   pool records. For a rare word, this covers all records containing it. For a common word, it
   covers those with the longest shared chain prefix, so a larger pool only makes it more selective.
3. The top hits across an anchor's windows, plus those within the sketch's error margin of them,
   are reranked by exact cosine similarity.
4. Optionally, anchors that share neighbours are then compared with each other's other neighbours.

There is no global sort. Chains are hash-partitioned into *cells* by their first word, and a skewed
cell is split on as long a prefix of the remaining words as needed. Partitioning depends only on
the records, so results are deterministic on any cluster.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from samefirm.columns import (
    ANCHOR,
    CANDIDATE,
    GROUP,
    ID,
    PAIR,
    RANK_DECIMALS,
    SOURCE,
    TEXT,
)
from samefirm.functions.batches import to_single_batch, rebatch_by_size
from samefirm.functions.grams import Vocabulary, tokenize_texts, paired_cosines
from samefirm.functions.ragged import Ragged, positions_in_runs
from samefirm.functions.sketches import (
    SKETCH_BITS,
    simhash_sketches,
    window_hamming_distances,
    word_chains,
)
from samefirm.operators.corpus import Corpus
from samefirm.operators.neighbours import NEIGHBOUR_SCHEMA, TOP_K, prepare_search_inputs
from samefirm.operators.refinement import MIN_CLOSE_COSINE, refine_neighbours
from samefirm.operators.shards import RECORD_BYTES, ShardPlan, partition_round_robin
from samefirm.operators.skew import BROADCAST_ROWS, join_many_to_one, top_n_per_group
from samefirm.operators.tfidf import TfidfModel
from samefirm.workspace import materialize

# A *hit* is a packed integer: Hamming distance in the high bits, pool record number in the low bits.
_NUMBER_BITS = 63 - SKETCH_BITS.bit_length()
_NUMBER_MASK = (1 << _NUMBER_BITS) - 1
# About 1.5 standard deviations of the Hamming distance between two sketches.
_SLACK_BITS = 0.7 * SKETCH_BITS**0.5
# Prefix lengths, in bits of a chain's remaining words, that a cell key can include.
_CELL_BITS = range(0, 65, 8)
# Number of sampled entries that represents a full cell during skew detection.
_SAMPLES_PER_CELL = 100
# A shard's index entries take several times as many bytes as its texts.
_BUCKETS_PER_SHARD = 2

_SKETCH_TYPE = pa.binary(SKETCH_BITS // 8)
_INDEX_ENTRY_SCHEMA = (
    "number long, is_anchor boolean, sketch binary, lead array<long>, rest array<long>"
)
_WINDOW_HITS_SCHEMA = "anchor long, n_compared long, hits array<long>"


@dataclass(frozen=True)
class WordSearch:
    """Approximate search settings. Increasing any of the first three improves recall.

    Attributes:
        window: Number of pool records an anchor is compared with per chain.
        coverage: Fraction of a text's weight, rarest words first, whose words each start a chain.
        shortlist: Maximum number of exact cosines computed per requested neighbour.
        close: Cosine threshold below which neighbours are selected by sketch alone.
        cell_size: Number of anchor entries or pool entries above which a cell is split.
        refinements: Number of :func:`refine_neighbours` passes to recover missed neighbours.
    """

    window: int = 256
    coverage: float = 0.85
    shortlist: int = 10
    close: float = MIN_CLOSE_COSINE
    cell_size: int = 100_000
    refinements: int = 0

    def __post_init__(self):
        if min(self.window, self.shortlist, self.cell_size) < 1:
            raise ValueError(f"all sizes must be positive, got {self}")
        if not (0 <= self.coverage <= 1 and 0 <= self.close <= 1):
            raise ValueError(f"coverage and close must lie between 0 and 1, got {self}")
        if self.refinements < 0:
            raise ValueError(f"refinements must not be negative, got {self}")

    def neighbours(self, corpus: Corpus, top_k: int = TOP_K) -> DataFrame:
        """Like :func:`find_nearest_neighbours`, but weaker neighbours may be missed or replaced.

        All returned cosines are exact. An anchor that shares no word with any record has no rows.
        """
        if top_k < 0:
            raise ValueError(f"top_k must not be negative, got {top_k}")
        anchors, pool = number_search_inputs(corpus, top_k)
        shortlists = self.shortlists(
            self.compare(anchors.union(pool), corpus.model, top_k), top_k
        )
        shortlists = materialize(shortlists, "shortlists")
        hits = shortlists.selectExpr("anchor", "explode(hits) AS hit")
        pairs = hits.selectExpr("anchor", f"hit & {_NUMBER_MASK} AS number")
        candidates = join_many_to_one(pairs, pool, ["number"]).withColumn(
            "number", col("anchor")
        )

        with_counts = anchors.join(
            shortlists.selectExpr("anchor AS number", "size(hits) AS n"), "number"
        )
        plan = ShardPlan.even(with_counts, f"(1L + n) * ({RECORD_BYTES})")
        sharded = plan.deal_out(
            anchors.union(candidates.select(*anchors.columns)), ["number"]
        )
        schema = f"{NEIGHBOUR_SCHEMA}, neighbour_rank int"
        neighbours = corpus.model.apply(
            sharded, plan, partial(_rerank_exact, top_k=top_k), schema
        )
        for _ in range(self.refinements):
            neighbours = refine_neighbours(
                materialize(neighbours, "neighbours"), corpus, top_k, self.close
            )
        return neighbours

    def entries(
        self, records: DataFrame, model: TfidfModel, plan: ShardPlan
    ) -> DataFrame:
        """Build the index: each record's ``number`` and ``sketch``, keyed by each chain's ``cell``.

        Cells with too many pool entries are split on a longer chain prefix. Cells with too many
        anchors are salted: each part gets a subset of the anchors and a copy of all pool entries.
        """
        skewed_cells = self._crowded_cells(records, model, plan)

        def join_cell_column(df: DataFrame, cells: pa.Table, column: str) -> DataFrame:
            lookup = records.sparkSession.createDataFrame(
                cells.select(["cell", column])
            )
            return df.join(broadcast(lookup), "cell", "left")

        entries = self._file(records, model, plan).withColumn("cell", _cell_key(0))
        for bits, next_bits in pairwise(_CELL_BITS):
            if len(
                full_cells := skewed_cells.filter(
                    (pc.field("bits") == bits) & pc.field("is_full")
                )
            ):
                split_key = when(col("is_full"), _cell_key(next_bits)).otherwise(
                    col("cell")
                )
                entries = (
                    join_cell_column(entries, full_cells, "is_full")
                    .withColumn("cell", split_key)
                    .drop("is_full")
                )
        if len(cells_to_salt := skewed_cells.filter(pc.field("n_parts") > 1)):
            salt_expr = "explode(if(is_anchor, array(number % n_parts), sequence(0, n_parts - 1)))"
            entries = join_cell_column(entries, cells_to_salt, "n_parts").fillna(
                {"n_parts": 1}
            )
            entries = entries.withColumn("part", expr(salt_expr))
            entries = entries.withColumn("cell", xxhash64("cell", "part"))
        return entries.select("cell", "rest", "number", "is_anchor", "sketch")

    def compare(self, records: DataFrame, model: TfidfModel, top_k: int) -> DataFrame:
        """Return one row per window with its ``anchor`` number, ``n_compared`` and top ``hits``."""
        plan = ShardPlan.even(records, RECORD_BYTES)
        n_buckets = max(1, _BUCKETS_PER_SHARD * plan.n_shards)
        entries = self.entries(records, model, plan).withColumn(
            "bucket", pmod("cell", n_buckets)
        )
        max_hits = self.shortlist * top_k
        max_distance = self._close_distance()
        window_size = max(self.window, max_hits)

        def compare_bucket(bucket: pa.Table) -> pa.Table:
            return _search_windows(
                to_single_batch(bucket), window_size, top_k, max_hits, max_distance
            )

        buckets = partition_round_robin(entries, col("bucket"), n_buckets).groupBy(
            "bucket", "task"
        )
        return buckets.applyInArrow(compare_bucket, _WINDOW_HITS_SCHEMA)

    def shortlists(self, window_hits: DataFrame, top_k: int) -> DataFrame:
        """Return each anchor's ``top_k`` hits, plus possibly close ones within the error margin."""
        merged_hits = array_distinct(sort_array(flatten(collect_list("hits"))))
        kth_distance = shiftright(get("hits", top_k - 1), _NUMBER_BITS)
        max_distance = least(
            kth_distance + _SLACK_BITS * 2**0.5, lit(self._close_distance())
        )

        def is_shortlisted(hit: Column, index: Column) -> Column:
            return (index < top_k) | (shiftright(hit, _NUMBER_BITS) <= max_distance)

        # An anchor's windows are spread across tasks, so map-side aggregation would not help.
        return (
            window_hits.select("anchor", "hits")
            .repartition("anchor")
            .groupBy("anchor")
            .agg(F.slice(merged_hits, 1, self.shortlist * top_k).alias("hits"))
            .withColumn("hits", F.filter("hits", is_shortlisted))
        )

    def _close_distance(self) -> float:
        """Convert the ``close`` cosine threshold to a Hamming distance, plus an error margin."""
        return SKETCH_BITS * math.acos(self.close) / math.pi + _SLACK_BITS

    def _crowded_cells(
        self, records: DataFrame, model: TfidfModel, plan: ShardPlan
    ) -> pa.Table:
        """Detect skewed cells at every prefix length from a sample of the records.

        Only the ``BROADCAST_ROWS`` largest are returned. Any other is a tiny fraction of the index.
        """
        sample_factor = max(1, self.cell_size // _SAMPLES_PER_CELL)
        sample = self._file(
            records.where(pmod(F.hash("number"), sample_factor) == 0), model, plan
        )
        cells = (
            struct(lit(n).alias("bits"), _cell_key(n).alias("cell")) for n in _CELL_BITS
        )
        return (
            sample.select("is_anchor", inline(array(*cells)))
            .groupBy("cell", "bits")
            .agg(
                count("*").alias("n_sampled"),
                expr(
                    f"count_if(NOT is_anchor) * {sample_factor} > {self.cell_size} AS is_full"
                ),
                expr(
                    f"ceil(count_if(is_anchor) * {sample_factor} / {self.cell_size}) AS n_parts"
                ),
            )
            .where("is_full OR n_parts > 1")
            .orderBy(desc("n_sampled"), "bits", "cell")
            .limit(BROADCAST_ROWS)
            .toArrow()
        )

    def _file(
        self, records: DataFrame, model: TfidfModel, plan: ShardPlan
    ) -> DataFrame:
        """Return one row per chain, with its group-scoped ``lead`` word and ``rest`` sort key."""
        hashes = {"group_hash": xxhash64(*GROUP), "text_hash": xxhash64(TEXT)}
        sharded = plan.deal_out(records.withColumns(hashes).drop(ID), ["number"])
        indexed = model.apply(
            sharded,
            plan,
            partial(_index_shard, coverage=self.coverage),
            _INDEX_ENTRY_SCHEMA,
        )
        return indexed.selectExpr(
            "number", "is_anchor", "sketch", "inline(arrays_zip(lead, rest))"
        )


def number_search_inputs(corpus: Corpus, top_k: int) -> tuple[DataFrame, DataFrame]:
    """Return the anchors and the pool with ``number``, a hashed surrogate key for the index.

    Duplicate pool texts tie, so only the first ``top_k`` can be neighbours and the rest are dropped.
    If two records collide on a number, they merely share their shortlist slots.
    """
    number = xxhash64(ID, SOURCE).bitwiseAND(_NUMBER_MASK)
    anchors, pool = (
        df.withColumn("number", number) for df in prepare_search_inputs(corpus)
    )
    capped_pool = top_n_per_group(pool, [TEXT, *GROUP], [ID], top_k, "copy").drop(
        "copy"
    )
    return anchors, materialize(capped_pool, "searched-pool")


def _cell_key(bits: int) -> Column:
    """Hash an entry's ``lead`` word and the first ``bits`` bits of ``rest`` into a cell key."""
    prefix = shiftrightunsigned("rest", 64 - bits) if bits else lit(0)
    return xxhash64("lead", prefix, lit(bits))


def _index_shard(
    shard: pa.RecordBatch, vocabulary: Vocabulary, coverage: float
) -> pa.Table:
    tokenized = tokenize_texts(shard[TEXT], vocabulary.sizes, vocabulary.grams)
    sketches = pa.py_buffer(
        simhash_sketches(shard[TEXT], tokenized, vocabulary).tobytes()
    )
    chains = word_chains(tokenized, vocabulary, coverage)
    row_indices, (lead, rest) = chains.row_of_item(), chains.items.T
    lead = lead ^ shard["group_hash"].to_numpy()[row_indices]
    # Break ties between equal chains by text hash, so that identical texts sort together.
    rest = rest | shard["text_hash"].to_numpy()[row_indices] & 0xFFFF
    columns = {
        "number": shard["number"],
        "is_anchor": shard["is_anchor"],
        "sketch": pa.Array.from_buffers(
            _SKETCH_TYPE, len(shard), [None, sketches]
        ).cast(pa.binary()),
        "lead": Ragged(chains.offsets, lead).to_arrow(),
        "rest": Ragged(chains.offsets, rest).to_arrow(),
    }
    return pa.table(columns)


def _search_windows(
    entries: pa.RecordBatch,
    window_size: int,
    top_k: int,
    max_hits: int,
    max_distance: float,
) -> pa.Table:
    """Sort the entries within each cell and return the best hits in each anchor's window.

    Keeps the ``top_k`` nearest hits, plus others within ``max_distance``, up to ``max_hits`` in total.
    """
    cells, sort_keys, numbers = (
        entries[name].to_numpy() for name in ("cell", "rest", "number")
    )
    order = np.lexsort((numbers, sort_keys, cells))
    is_anchor = entries["is_anchor"].to_numpy(zero_copy_only=False)[order]
    anchors = order[is_anchor]
    pool = order[~is_anchor]
    cell_starts, cell_ends = (
        cells[pool].searchsorted(cells[anchors], side) for side in ("left", "right")
    )
    lengths = np.minimum(cell_ends - cell_starts, window_size)
    starts = np.clip(
        np.cumsum(~is_anchor)[is_anchor] - window_size // 2,
        cell_starts,
        cell_ends - lengths,
    )

    sketch_buffer = entries["sketch"].cast(_SKETCH_TYPE).buffers()[1]
    sketches = np.frombuffer(
        sketch_buffer, (np.uint8, _SKETCH_TYPE.byte_width), len(entries)
    )
    results = [np.zeros((3, 0), np.int64)]
    pool_numbers = numbers[pool]
    for rows, distances in window_hamming_distances(
        sketches[anchors], sketches[pool], starts, lengths
    ):
        hits = sliding_window_view(pool_numbers, distances.shape[1])[starts[rows]]
        hits |= distances.astype(np.int64) << _NUMBER_BITS
        hits = np.sort(hits, axis=1)[:, :max_hits]
        keep_mask = hits >> _NUMBER_BITS <= max_distance
        keep_mask[:, :top_k] = True
        results.append((rows, keep_mask.sum(axis=1), hits[keep_mask]))
    rows, n_hits, hits = map(np.concatenate, zip(*results))
    columns = [
        numbers[anchors[rows]],
        lengths[rows],
        Ragged.from_lengths(n_hits, hits).to_arrow(),
    ]
    return pa.table(columns, ["anchor", "n_compared", "hits"])


def _rerank_exact(
    shard: pa.RecordBatch, vocabulary: Vocabulary, top_k: int
) -> pa.Table:
    """Join candidates to anchors on ``number`` and keep each anchor's ``top_k`` by exact cosine."""
    records = pa.table(shard)
    anchors = records.filter(pc.field("is_anchor")).select([ID, TEXT, "number"])
    anchors = anchors.rename_columns([ANCHOR, "asked", "number"])
    candidates = records.filter(~pc.field("is_anchor")).rename_columns({ID: CANDIDATE})
    pairs = candidates.join(anchors, "number", join_type="inner", use_threads=False)
    pairs = to_single_batch(pairs.sort_by([(name, "ascending") for name in PAIR]))

    batch_cosines = (
        paired_cosines(batch["asked"], batch[TEXT], vocabulary)
        for batch in rebatch_by_size([pairs])
    )
    cosines = np.concatenate([np.zeros(0), *batch_cosines])
    anchor_codes = pairs[ANCHOR].dictionary_encode().indices.to_numpy()
    order = np.lexsort((-cosines.round(RANK_DECIMALS), anchor_codes))
    ranks = 1 + positions_in_runs(anchor_codes[order]).astype(np.int32)
    top_indices = order[ranks <= top_k]
    top_pairs = pairs.select([*PAIR, *GROUP]).take(top_indices)
    columns = [*top_pairs.columns, cosines[top_indices], ranks[ranks <= top_k]]
    return pa.table(columns, [*top_pairs.column_names, "cosine", "neighbour_rank"])
