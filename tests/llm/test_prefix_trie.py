"""Tests for the prefix trie against a dict-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from samefirm.llm import prefix_trie
from samefirm.llm.prefix_trie import PrefixTrie
from samefirm.llm.queries import build_trie_report
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS

TURN_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "turn": pa.int64(), "role": "string", "text": "string"}
)


def create_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )
    extra_cols = (
        *CONFLICTING_COLUMNS,
        "depth",
        "parent",
        "content",
        "slot",
        "count",
        "copy",
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in extra_cols}
    )


def group_conversations(rows):
    by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conv[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(by_conv[key])]
        for key in by_conv.keys() - {None}
    }


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in ids_by_prefix if node)
    leaves = Counter()
    saved_chars = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved_chars[node[:depth]] += (len(ids) - 1) * len(
                node[-1][1] if node else ""
            )
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(key) for key in ids if len(conversations[key]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        totals = len(ids), children[node], leaves[node], saved_chars[node]
        yield ids[0], len(node), parent, *totals, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def edge_case_rows():
    """Return rows with branches at every depth, duplicates, tied and null turns, and very long text."""
    rng, conversations = random.Random(0), [[]]
    turns = [
        ("user", "hi"),
        ("user", "hé😀"),
        ("use", "rhi"),
        (None, "hi"),
        ("", None),
        ("a", ""),
    ]
    for _ in range(150):
        parent = rng.choice(conversations[-8:])
        conversations.append(
            parent[: rng.randint(0, 60)] + rng.choices(turns, k=rng.randrange(9))
        )
    rows = [
        (7 * key - 303, 3 * n - 5, *turn)
        for key, conversation in enumerate(conversations)
        for n, turn in enumerate(conversation)
    ]
    rows += [(key, 0, "user", "the same") for key in range(9_990, 10_300)]
    for key in (1, 2):
        rows += [
            (key, None, "b", "x"),
            (key, 0, "a", "z"),
            (key, 0, "a", "y"),
            (key, 0, "B", "z"),
        ]
        rows += [(key, 1, "a", "long " * 400_000)] * 2 + [(None, 0, "user", "hi")]
    rows += [
        (3, n, *turn) for n, turn in enumerate([("b", "x"), ("B", "z"), ("a", "y")])
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "band_height, threshold", [(3, "10MB"), (16, "-1"), (1_000, "10MB")]
)
def test_nodes_match_brute_force(spark, set_conf, monkeypatch, band_height, threshold):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(prefix_trie, "_SHELF_BITS", 3)
    rows = edge_case_rows()
    expected = list(brute_force(group_conversations(rows)))
    assert max(depth for _, depth, *_ in expected) > 2 * 16
    assert_rows(
        build_trie_report(PrefixTrie.of(create_turns_df(spark, rows), band_height)),
        expected,
    )


def test_deep_conversation_has_bounded_passes_and_array_sizes(spark, monkeypatch):
    max_sizes = []
    original_staged = prefix_trie.staged

    def stage_and_measure(df, label):
        staged_df = original_staged(df, label)
        if label == "bands":
            max_sizes.append(staged_df.agg(F.max(size("line"))).first()[0])
        return staged_df

    monkeypatch.setattr(prefix_trie, "staged", stage_and_measure)
    turn_exprs = (
        "id % 2 AS conv_id",
        "bigint(NULL) AS turn",
        "'user' AS role",
        "'abc' AS text",
    )
    nodes_df = PrefixTrie.of(spark.range(100_000).selectExpr(*turn_exprs)).nodes
    expected = [
        (depth, 2, 1, 3 * min(50_001 - depth, 50_000)) for depth in range(50_001)
    ]
    assert_rows(
        nodes_df.select("depth", "n_convs", "n_leaves", "saved_chars"), expected
    )
    assert max_sizes == [16, 16, 16, 12]


def test_with_texts_adds_role_and_text_to_nodes(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "user", "hi"), (2, 5, "user", "hi"), (2, 6, None, "yes")]
    )
    nodes_df = (
        PrefixTrie.of(turns_df)
        .with_texts(turns_df)
        .select("depth", "role", "text", "n_convs")
    )
    assert_rows(nodes_df, [(0, None, None, 2), (1, "user", "hi", 2), (2, "", "yes", 1)])


def test_shared_prefix_lengths_and_dedup_match_brute_force(spark, no_broadcast):
    rows = edge_case_rows()
    convs, expected = group_conversations(rows), []
    for key, turns in convs.items():
        prefix_len = max(
            (len(commonprefix([turns, convs[k]])) for k in convs if k < key), default=0
        )
        covering_ids = (
            k
            for k in convs
            if convs[k][: len(turns)] == turns and (convs[k] != turns or k < key)
        )
        expected.append((key, len(turns), prefix_len, next(covering_ids, None) is None))
    trie = PrefixTrie.of(create_turns_df(spark, rows))
    assert_rows(trie.conversations(), expected)
    retained_ids = {key for key, *_, is_retained in expected if is_retained}
    retained_rows = collect_rows(
        create_turns_df(spark, [row for row in rows if row[0] in retained_ids])
    )
    assert_rows(trie.drop_covered(create_turns_df(spark, rows)), retained_rows)


def test_empty_input_returns_no_nodes(spark):
    trie = PrefixTrie.of(create_turns_df(spark, []))
    assert (
        build_trie_report(trie).collect()
        == trie.drop_covered(create_turns_df(spark, [])).collect()
        == []
    )
