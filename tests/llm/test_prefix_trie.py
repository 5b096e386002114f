"""Compare prefix tries with a brute-force enumeration of all prefixes, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from cityloom.llm import list_digests, prefix_trie, tree_rollup
from cityloom.llm.prefix_trie import PrefixTrie
from cityloom.llm.queries import trie_report
from cityloom.operators import relational
from cityloom.runtime import create_local_df
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REPORT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes".split()
)


def reference_report(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    report = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        position = conv_ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(conv_ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            saved_bytes,
        )
        report.append(
            (*position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return report


def random_conversations(
    seed: int, count: int, turn_limit: int
) -> dict[int, list[tuple[str, str]]]:
    rng, conversations = random.Random(seed), {}
    for conv_id in rng.sample(range(-20, 2000), count):
        prefix = rng.choice([[], *conversations.values()])[: rng.randrange(turn_limit)]
        suffix = [
            (rng.choice("ua"), rng.choice(["", "é", "yes"]))
            for _ in range(rng.randrange(turn_limit - len(prefix)))
        ]
        conversations[conv_id] = prefix + suffix
    return conversations


def create_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    return create_local_df(spark, rows[::-1], TURNS_SCHEMA), ids_df


def test_handles_skewed_and_long_conversations_without_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "MAX_TURNS_PER_TASK", 20)
    monkeypatch.setattr(list_digests, "IDS_PER_STRETCH", 8)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    conversations = random_conversations(1, 40, 12)
    conversations |= {
        3000 + length: [("u", "again")] * length
        for length in (3, 4, 5, 16, 17, 64, 150)
    }
    conversations |= dict.fromkeys(range(9950, 10_050), [("u", "again")] * 2)
    assert_same_rows(
        trie_report(*create_turns_df(spark, conversations)),
        reference_report(conversations),
    )


@pytest.mark.parametrize("max_task_nodes", [1, 10, 10_000])
def test_totals_are_independent_of_max_task_nodes(spark, max_task_nodes):
    conversations = random_conversations(2, 30, 9)
    trie = PrefixTrie(
        *create_turns_df(spark, conversations), max_task_nodes=max_task_nodes
    )
    assert_same_rows(
        trie.nodes.select(REPORT_COLUMNS),
        [row[:-1] for row in reference_report(conversations)],
    )


def test_deep_chain_splits_in_logarithmic_rounds(spark, monkeypatch):
    split_calls = []
    original_split = tree_rollup._split
    monkeypatch.setattr(
        tree_rollup,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    turns_df = spark.range(8000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'u' AS role", "'ok' AS text"
    )
    nodes_df = PrefixTrie(turns_df, max_task_nodes=500).nodes.select(
        "depth", "n_leaves", "saved_bytes"
    )
    assert_same_rows(
        nodes_df, [(depth, 1, 2 * min(4000, 4001 - depth)) for depth in range(4001)]
    )
    assert len(split_calls) == 3


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[
            (1, 0, "u", "b"),
            (1, None, None, None),
            (2, 5, "", ""),
            (2, 6, "u", "b"),
            (2, 6, "u", "b"),
        ],
        *[
            (3, 0, "ab", "c"),
            (3, 0, "a", "bc"),
            (None, 1, "a", "bc"),
            (None, 1, "ab", "c"),
            (None, 2, "u", "alone"),
        ],
        *[(4, 0, "u", long_text + "1"), (5, 0, "u", long_text + "2")],
    ]
    turns_df = create_local_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS node", "3 AS digest", "4 AS digest"
    )
    trie = PrefixTrie(turns_df, max_task_nodes=2)
    expected = [
        (1, 0, None, 6, 4, 4, 4),
        *[(1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 2, 1, 1, 1), (2, 3, 1, 1, 0, 1, 0)],
        *[
            (3, 1, 1, 2, 1, 1, 3),
            (None, 3, 3, 1, 0, 1, 0),
            (4, 1, 1, 1, 0, 1, 0),
            (5, 1, 1, 1, 0, 1, 0),
        ],
    ]
    assert_same_rows(
        trie.nodes.filter("NOT (conv_id <=> 3 AND depth = 2)").select(REPORT_COLUMNS),
        expected,
    )
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert_same_rows(end_depths_df, [(1, 2), (2, 3), (3, 2), (None, 3), (4, 1), (5, 1)])
    expected_turns = [("", ""), ("u", "b"), ("u", "b"), *(row[2:] for row in rows[7:])]
    assert_same_rows(trie.last_turns().select("role", "text"), expected_turns)


def test_empty_turns_produce_root_only_if_conversations_exist(spark):
    assert trie_report(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []
    assert_same_rows(
        trie_report(*create_turns_df(spark, {10: [], 9: []})),
        reference_report({10: [], 9: []}),
    )
