"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus. Documents with too many unique shingles cannot match anything
   and are pruned, and documents with identical shingle sets are collapsed into one node.
2. Index nodes by their prefix signatures (:mod:`samefirm.llm.prefixes`).
3. Verify each node against one likely hub, which connects a near-duplicate cluster with one
   comparison per member. Repeat with new hubs for as long as this eliminates many candidate pairs.
4. Verify the remaining pairs that share a signature but are not yet connected. Any unverified edge
   therefore lies within a component and cannot change it. Most candidate pairs are pruned early by
   an exact overlap bound computed from two small bitmaps (:mod:`samefirm.llm.overlaps`).
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from samefirm.functions.batches import rebatch_by_size
from samefirm.functions.ragged import Ragged, spans
from samefirm.llm.corpus_counts import CorpusCounts, map_with_counts
from samefirm.llm.documents import select_id_and_text, filter_kept_documents, staged
from samefirm.llm.overlaps import (
    BITMAP_COLUMNS,
    SetTiles,
    overlap_upper_bound,
    with_bitmaps,
)
from samefirm.llm.prefixes import generate_prefix_signatures
from samefirm.llm.words import (
    Words,
    as_binary,
    as_bytes,
    as_lists,
    from_lists,
    hash_windows,
    is_run_start,
)
from samefirm.operators.clusters import connected_components
from samefirm.operators.skew import join_many_to_many, join_many_to_one

_BYTES_PER_WORD = 6
# Up to this many unresolved pairs per posting, verifying them is cheaper than another hub round.
_PAIRS_PER_POSTING = 16
_PAIR_COLUMNS = ("node", "root", "other", "other_root")
_PROFILE_SCHEMA = "doc_id long, text_hash long, size long, set_digest binary, shared array<long>, classes binary"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, and only A-Z is lowercased. A shingle is
    ``shingle_words`` consecutive words, or the entire text if shorter, compared by a 64-bit hash.
    Shingles in at least ``frequent_from[0]`` documents are indexed in pairs, those in at least
    ``frequent_from[1]`` in triples, and so on; this affects performance but never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    frequent_from: tuple[int, ...] = (32, 32_768)

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and
        ``text_hash`` for every row.

        ``component_id`` is the smallest id in the connected component, and that document is
        ``kept``. Null or blank texts have no shingles and match nothing. Repeated rows match like
        any other duplicates and get identical results. ``component_id`` is null if all ids in the
        component are null. All shingles of a text are used, regardless of its length.
        """
        profiled = map_with_counts(
            select_id_and_text(documents),
            lambda texts: self._shingle_sets(texts).items,
            self._profiles,
            _PROFILE_SCHEMA,
            _BYTES_PER_WORD,
        )
        profiles = staged(profiled, "shingle-profiles")
        candidates = profiles.where("set_digest IS NOT NULL")
        distinct_sets = candidates.drop("doc_id", "text_hash").dropDuplicates(
            ["set_digest"]
        )
        sets = staged(
            distinct_sets.withColumn("node", monotonically_increasing_id()),
            "shingle-sets",
        )

        roots = self._roots(sets)
        members = join_many_to_one(
            candidates.drop("shared", "classes"), roots, ["set_digest"]
        )
        members = staged(members, "members")
        component_stats = members.groupBy("root").agg(
            expr("min(struct(doc_id IS NULL, doc_id, text_hash)) AS first"),
            F.count("*").alias("component_size"),
        )
        clustered = join_many_to_one(members, component_stats, ["root"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "doc_id <=> first.doc_id AND text_hash = first.text_hash AS kept",
            "text_hash",
        )
        singletons = profiles.where("set_digest IS NULL")
        return clustered.union(
            singletons.selectExpr("doc_id", "size", "doc_id", "1", "true", "text_hash")
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Return one document per connected component, with all its columns."""
        return filter_kept_documents(documents, self.components(documents))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _roots(self, sets: DataFrame) -> DataFrame:
        """Map each ``set_digest`` to the ``root`` that identifies its connected component."""
        signatures = sets.drop("set_digest").mapInArrow(
            self._postings, "signature long, node long, size long, reach long"
        )
        postings = staged(signatures, "postings").selectExpr(
            "*", "node AS root", "false AS in_largest"
        )
        roots = sets.selectExpr("set_digest", "node", "node AS root")
        prev_n_pairs = math.inf
        pair_budget = _PAIRS_PER_POSTING * postings.count()
        tiles = SetTiles.of(sets)
        for iteration in count():
            roots = _merge_components(
                roots, self._verified(_hub_pairs(postings, iteration), tiles)
            )
            postings, n_pairs = _find_unresolved_postings(postings, roots)
            if n_pairs <= pair_budget or n_pairs > 0.9 * prev_n_pairs:
                break
            prev_n_pairs = n_pairs
        if n_pairs:
            pairs = _cross_component_pairs(postings, sets).where(
                self._is_enough(overlap_upper_bound())
            )
            roots = _merge_components(
                roots, self._verified(pairs.select(*_PAIR_COLUMNS).distinct(), tiles)
            )
        return roots.drop("node")

    def _verified(self, pairs: DataFrame, tiles: SetTiles) -> DataFrame:
        """Return both roots of each (``node``, ``other``) pair that meets the threshold."""
        overlaps = tiles.overlaps(staged(pairs, "candidates"))
        return overlaps.where(self._is_enough(col("overlap"))).select(
            "root", "other_root"
        )

    def _is_enough(self, overlap: Column) -> Column:
        """Check whether sets of ``size`` and ``other_size`` with this overlap meet the threshold."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return (
            overlap * (denominator + numerator)
            >= (col("size") + col("other_size")) * numerator
        )

    def _shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = Words.between_spaces(pc.ascii_lower(texts)).hashes()
        padding = np.maximum(self.shingle_words - words.lengths, 0) * (
            words.lengths > 0
        )
        padded_items = np.insert(words.items, np.repeat(words.offsets[1:], padding), 0)
        padded = Ragged.from_lengths(words.lengths + padding, padded_items)
        counts = np.maximum(padded.lengths - self.shingle_words + 1, 0)
        hashes = hash_windows(padded.items, self.shingle_words)[
            spans(padded.offsets[:-1], counts)
        ]
        offsets = np.append(0, counts.cumsum())
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = is_run_start(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first)
        return Ragged(distinct_indices.searchsorted(offsets), hashes[distinct_indices])

    def _profiles(self, batch: pa.RecordBatch, counts: CorpusCounts) -> pa.Table:
        """Return each set's size and, for match candidates, its shared shingles, rarest first."""
        sets = self._shingle_sets(batch["text"])
        frequencies = counts.of(sets.items)
        row_indices = sets.row_of_item()
        n_shared = np.bincount(row_indices[frequencies > 1], minlength=sets.n_rows)
        numerator, denominator = self._ratio.as_integer_ratio()
        candidate_mask = (n_shared > 0) & (
            n_shared * denominator >= sets.lengths * numerator
        )

        shared = np.flatnonzero((frequencies > 1) & candidate_mask[row_indices])
        shared = shared[np.lexsort((frequencies[shared], row_indices[shared]))]
        offsets = np.append(0, np.cumsum(n_shared * candidate_mask))
        classes = 1 + np.searchsorted(self.frequent_from, frequencies[shared], "right")
        digests = [
            (
                hashlib.blake2b(sets.items[start:end], digest_size=16).digest()
                if is_candidate
                else None
            )
            for start, end, is_candidate in zip(
                sets.offsets, sets.offsets[1:], candidate_mask
            )
        ]
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": sets.lengths,
                "set_digest": pa.array(digests, pa.binary()),
                "shared": as_lists(Ragged(offsets, sets.items[shared].view(np.int64))),
                "classes": as_binary(Ragged(offsets, classes.astype(np.uint8))),
            }
        )

    def _postings(self, batches):
        for sets in rebatch_by_size(batches, 2_000_000):
            offsets, shingles = from_lists(sets["shared"])
            tokens = Ragged(offsets, shingles.view(np.uint64))
            classes = as_bytes(sets["classes"]).items
            sizes = sets["size"].to_numpy()
            n_classes = len(self.frequent_from) + 1
            for signatures in generate_prefix_signatures(
                tokens, classes, sizes, self._ratio, n_classes
            ):
                yield pa.record_batch(
                    {
                        "signature": signatures.values.view(np.int64),
                        "node": sets["node"].take(signatures.rows),
                        "size": sizes[signatures.rows],
                        "reach": signatures.reach,
                    }
                )


def _hub_pairs(postings: DataFrame, iteration: int) -> DataFrame:
    """Pair each node with at most one hub: the highest-scoring one across its signatures.

    In the first iteration, a signature's hub is the node with the most slack (``reach - size``),
    such as the original of many edited copies. Later hubs are sampled from the nodes outside the
    largest component.
    """
    slack = shiftleft(col("reach") - col("size"), 31) if iteration == 0 else 0
    hub_score = slack + shiftrightunsigned(xxhash64("node", lit(iteration)), 33)
    hub_score = when(~col("in_largest"), hub_score)
    hubs = postings.groupBy("signature").agg(
        max_by("node", hub_score).alias("other"),
        max_by("root", hub_score).alias("other_root"),
        F.max(hub_score).alias("merit"),
        F.count("*").alias("n_nodes"),
    )
    hubs = staged(hubs.where("n_nodes > 1"), "hubs")
    return (
        join_many_to_one(
            postings.select("signature", "node", "root"), hubs, ["signature"]
        )
        .where("root != other_root")
        .groupBy("node", "root")
        .agg(*(max_by(name, "merit").alias(name) for name in ("other", "other_root")))
    )


def _find_unresolved_postings(
    postings: DataFrame, roots: DataFrame
) -> tuple[DataFrame, float]:
    """Return postings that could still merge two components, and an upper bound on their pair count.

    Each posting gets its ``root`` and an ``in_largest`` flag for its signature's largest component.
    """
    with_roots = join_many_to_one(
        postings.drop("root", "in_largest"), roots.drop("set_digest"), ["node"]
    )
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    unresolved_signatures = (
        with_roots.groupBy("signature", "root")
        .agg(F.count("*").cast("double").alias("n"), *size_bounds)
        .groupBy("signature")
        .agg(
            max_by("root", "n"),
            expr("(sum(n) * sum(n) - sum(n * n)) / 2"),
            *size_bounds,
        )
        .toDF("signature", "largest", "n_pairs", "least_size", "most_reach")
        .where("n_pairs > 0 AND least_size <= most_reach")
    )
    unresolved_signatures = staged(unresolved_signatures, "mixed-signatures")
    unresolved_postings = (
        join_many_to_one(
            with_roots, unresolved_signatures, ["signature"], count_on=postings
        )
        .where("least_size <= reach AND size <= most_reach")
        .selectExpr(*with_roots.columns, "root = largest AS in_largest")
    )
    return (
        staged(unresolved_postings, "postings"),
        unresolved_signatures.agg(F.sum("n_pairs")).first()[0] or 0,
    )


def _cross_component_pairs(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each signature's cross-component pairs that pass the size filter, with their bitmaps.

    Only nodes outside a signature's largest component are on the left side of the join, which
    avoids generating the pairs within a near-duplicate cluster.
    """
    postings = join_many_to_one(
        postings, staged(with_bitmaps(sets), "bitmaps"), ["node"]
    )
    columns = ("root", "size", "reach", "in_largest", *BITMAP_COLUMNS)
    alias_exprs = (f"{column} AS other_{column}" for column in columns)
    other_postings = postings.selectExpr("signature", "node AS other", *alias_exprs)
    return (
        join_many_to_many(
            postings.where("NOT in_largest"), other_postings, ["signature"]
        )
        .where("other_in_largest OR other_root < root")
        .where("size <= other_reach AND other_size <= reach")
    )


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated ``roots``."""
    edges = staged(edges, "links")
    if edges.isEmpty():
        return roots
    joined = join_many_to_one(
        roots, connected_components(edges).toDF("root", "merged"), ["root"], "left"
    )
    merged = joined.selectExpr("set_digest", "node", "coalesce(merged, root) AS root")
    return staged(merged, "roots")
