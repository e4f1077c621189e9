"""A trie of shared conversation prefixes, with aggregates for every subtree.

Each node is a distinct prefix of turns. Its ID is the sum of a 104-bit hash of each turn and its
depth, so one cumulative sum assigns all node IDs without shuffling any text.

Totals are rolled up in *bands* with a fixed number of levels. A node contributes its values only
to its ancestors within the band and to the *band root*, its ancestor just above the band. Band
roots form their own trie, shallower by a factor of the band height. That trie is aggregated first,
recursively, and each band root then propagates its descendants' totals into the band above. Row
fan-out is therefore bounded by the band height, and the number of passes is logarithmic in depth.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from samefirm.functions.text import empty_if_null
from samefirm.llm.documents import staged, text_or_empty, with_prefix_sum
from samefirm.operators.numbering import with_row_number
from samefirm.operators.skew import join_many_to_one

BAND_HEIGHT = 16

_NODE_ID_TYPE = "decimal(38, 0)"
_TOTAL_COLUMNS = ("n_leaves", "saved_chars")
# Log2 of the maximum number of turns per conversation that a single task sums.
_SHELF_BITS = 14


def number_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to *steps*, each with ``conv_id``,
    a 1-based ``depth``, a ``content`` hash and the text length ``n_chars``.

    A null role or text is treated as empty. Null turns sort first, and ties are broken by role and
    then text; duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped.
    There is no limit on text or conversation length.
    """
    valid_turns = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias("slot"),
        *_role_and_text_columns(),
    ).where("slot.conv_id IS NOT NULL")
    duplicate_keys = staged(
        valid_turns.groupBy("slot").count().where("count > 1"), "tied-turns"
    )
    hashed_turns = join_many_to_one(
        valid_turns, duplicate_keys, ["slot"], "left"
    ).select(
        "slot.*",
        when(col("count") > 1, struct("role", "text")).alias("tie_break"),
        monotonically_increasing_id().alias("copy"),
        _content_hash(),
        length("text").cast("long").alias("n_chars"),
    )
    sort_keys = ["turn", "tie_break", "copy"]
    return with_row_number(
        staged(hashed_turns, "turns"), ["conv_id"], sort_keys, "depth"
    ).drop(*sort_keys)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie where a conversation is a *member* of each of its prefix nodes, including the root (depth 0).

    Attributes:
        nodes: One row per ``node``, with ``parent``, ``depth``, the ``content`` hash of its last
            turn, its minimum member ``conv_id``, its parent's minimum as ``parent_conv_id``,
            ``n_convs`` and ``n_children``. Subtree totals include the node itself: ``n_leaves`` is
            the leaf count and ``saved_chars`` is the number of code points saved by sharing turns.
        ends: The terminal ``node`` of each ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, band_height: int = BAND_HEIGHT) -> "PrefixTrie":
        """Build a trie from turns (see :func:`number_turns` for the schema). Empty input yields no root."""
        steps = number_turns(turns)
        return cls.from_steps(steps, steps, band_height)

    @classmethod
    def from_steps(
        cls, steps: DataFrame, conversations: DataFrame, band_height: int = BAND_HEIGHT
    ) -> "PrefixTrie":
        """Build a trie over every ``conv_id`` in ``conversations``. Those without steps end at the root."""
        if band_height < 2:
            raise ValueError("a band must be at least two depths high")
        conv_ids = conversations.select("conv_id").distinct()
        root_id = lit(0).cast(_NODE_ID_TYPE)
        root_rows = conv_ids.select(
            "conv_id", lit(0).cast("long").alias("depth"), root_id.alias("node")
        )
        paths = staged(
            _assign_node_ids(steps).unionByName(root_rows, allowMissingColumns=True),
            "paths",
        )

        nodes = paths.groupBy("node", "parent", "depth", "content", "n_chars").agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
        )
        nodes = staged(nodes, "nodes")
        child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
        nodes = staged(
            nodes.join(child_counts, "node", "left").fillna(0, ["n_children"]), "nodes"
        )

        node_metrics = nodes.selectExpr(
            "node",
            "bigint(n_children = 0) AS n_leaves",
            "(n_convs - 1) * zeroifnull(n_chars) AS saved_chars",
        )
        max_depth = nodes.agg(F.max("depth")).first()[0] or 0
        totals = _compute_subtree_totals(
            node_metrics, paths.where("depth > 0"), max_depth, band_height
        )
        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        enriched_nodes = join_many_to_one(
            nodes.drop("n_chars"), parents, ["parent"], "left"
        )
        ends = paths.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
        return cls(enriched_nodes.join(totals, "node"), staged(ends, "ends"))

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        texts = (
            turns.select(*_role_and_text_columns())
            .distinct()
            .select(_content_hash(), "role", "text")
        )
        return join_many_to_one(
            staged(self.nodes, "nodes"), texts, ["content"], "left"
        ).drop("content")

    def conversations(self) -> DataFrame:
        """Return each ``conv_id`` with ``n_turns`` and columns for two ways to deduplicate training data.

        The first ``n_seen_turns`` turns are a prefix of a conversation with a lower ID, so masking
        them leaves each node in exactly one conversation. Alternatively, filter on ``kept``, which
        marks the lowest ID at each leaf. Every other conversation is a prefix of one of these.
        """
        new_turn_counts = self.nodes.where("depth > 0").groupBy("conv_id").count()
        node_lookup = self.nodes.selectExpr(
            "node", "depth", "n_children", "conv_id AS smallest"
        )
        terminal_nodes = join_many_to_one(
            self.ends, staged(node_lookup, "last-nodes"), ["node"]
        )
        return terminal_nodes.join(new_turn_counts, "conv_id", "left").selectExpr(
            "conv_id",
            "depth AS n_turns",
            "depth - zeroifnull(count) AS n_seen_turns",
            "n_children = 0 AND conv_id = smallest AS kept",
        )

    def drop_covered(self, turns: DataFrame) -> DataFrame:
        """Filter turns to conversations marked ``kept`` by :meth:`conversations`, preserving all columns."""
        retained_ids = staged(
            self.conversations().where("kept").select("conv_id"), "kept-conversations"
        )
        keyed_turns = turns.select(
            col("conv_id").cast("long"), struct("*").alias("row")
        )
        return join_many_to_one(
            keyed_turns, retained_ids, ["conv_id"], "left_semi"
        ).select("row.*")


def _role_and_text_columns() -> tuple[Column, Column]:
    return empty_if_null(col("role").cast("string")).alias(
        "role"
    ), text_or_empty().alias("text")


def _content_hash() -> Column:
    serialized = concat_ws(":", length("role"), "role", "text")
    return unhex(sha2(serialized, 256)).alias("content")


def _assign_node_ids(steps: DataFrame) -> DataFrame:
    """Add the IDs of each step's source (``parent``) and destination (``node``)."""
    high_bits = xxhash64("depth", "content")
    low_bits = shiftright(xxhash64("content", "depth"), 24)
    hashed_steps = steps.withColumn(
        "code", high_bits.cast("decimal(19, 0)") * (1 << 40) + low_bits
    )
    prefix_sums = with_prefix_sum(
        hashed_steps, "code", "depth", _SHELF_BITS, ["conv_id"]
    )
    parent, node = (
        expr(expression).cast(_NODE_ID_TYPE)
        for expression in ("before", "before + code")
    )
    return prefix_sums.select(
        *steps.columns, parent.alias("parent"), node.alias("node")
    )


def _compute_subtree_totals(
    node_metrics: DataFrame, paths: DataFrame, max_depth: int, height: int
) -> DataFrame:
    """Sum ``node_metrics`` over each ``node`` and all of its descendants."""
    band_window = Window.partitionBy(
        "conv_id", expr(f"(depth - 1) DIV {height}")
    ).orderBy("depth")
    band_root = first("parent").over(band_window)
    band_path = collect_list("node").over(band_window)
    banded = paths.withColumns({"band_root": band_root, "line": band_path})
    banded = staged(
        banded.select("conv_id", "depth", "node", "band_root", "line"), "bands"
    )
    band_paths = banded.select("node", "band_root", "line").distinct()
    metrics = node_metrics.join(band_paths, "node", "left")

    band_totals = _sum_by_node(col("band_root"), metrics.where("band_root IS NOT NULL"))
    if max_depth > height:
        root_paths = banded.where(col("depth") % height == 0).selectExpr(
            "conv_id", f"depth DIV {height} AS depth", "node", "band_root AS parent"
        )
        band_totals = _compute_subtree_totals(
            staged(band_totals, "band-sums"), root_paths, max_depth // height, height
        )
    metrics = metrics.union(
        staged(band_totals, "band-totals").join(band_paths, "node", "left")
    )
    return _sum_by_node(explode(coalesce("line", array("node"))), metrics)


def _sum_by_node(node: Column, metrics: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return (
        metrics.select(node.alias("node"), *_TOTAL_COLUMNS).groupBy("node").agg(*sums)
    )
