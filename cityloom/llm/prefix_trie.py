"""A conversation trie for finding shared prefixes and measuring the storage saved by deduplicating them.

Texts are read once and reduced to digests. A node's id is a SHA-256 digest, truncated to 128 bits, of all the turns
in its prefix, so a single aggregation groups equal prefixes at any depth. Subtree totals come from ``tree_rollup``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from cityloom.functions.columns import ColumnOrName, column
from cityloom.llm.tree_rollup import subtree_totals
from cityloom.operators.ordering import with_running_total
from cityloom.operators.relational import (
    estimate_memory_bytes,
    join_null_safe,
    with_join_hint,
    materialize_lookup,
)
from cityloom.runtime import materialize, materialize_with_metrics, stores_result

ROOT = b""
MAX_TURNS_PER_TASK = 2**14
TURNS_PER_BLOCK = 64


class PrefixTrie:
    """Prefix trie of the conversations in ``turns`` (one row per turn). ``conversations`` can add ids with no turns.

    Each distinct prefix of turns (role and text) is a node, with the empty prefix at the root. A node's members are
    the conversations with that prefix. ``nodes`` has one row per node: its id ``node``, its ``parent``, ``depth``,
    ``conv_id`` (minimum member id), ``parent_conv_id``, ``n_convs`` (member count), ``n_ends`` (members that end
    there), ``n_children`` and ``n_bytes`` (UTF-8 size of its last text). Over its subtree, including the node itself,
    ``n_leaves`` counts the leaves and ``saved_bytes`` sums ``(n_convs - 1) * n_bytes``. ``ends`` maps each ``conv_id``
    to its terminal ``node``.

    Turns are sorted by ``order_columns``, nulls first, with the turn's digest as a tiebreaker, so results do not depend
    on row order. Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are never
    truncated. Rows with a null id form one conversation; a node's ``conv_id`` is null only if that is its sole member.
    With no conversations there is no root. Other columns are not read. Trie components are split to at most
    ``max_task_nodes`` nodes before being loaded into a task.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        *,
        id_column: str = "conv_id",
        order_columns: Sequence[str] = ("turn",),
        role_column: str = "role",
        text_column: str = "text",
        max_task_nodes: int = 256,
    ):
        conv_id = column(id_column).cast("bigint").alias("conv_id")
        role, text = (
            coalesce(column(name).cast("string"), lit(""))
            for name in (role_column, text_column)
        )
        digest = _digest(concat_ws(":", octet_length(role), role, text)).alias("digest")
        sort_key = struct(
            *(column(name).alias(f"key_{i}") for i, name in enumerate(order_columns))
        ).alias("order")
        self._contents = turns.select(digest, role.alias("role"), text.alias("text"))

        hashed_turns = turns.select(
            conv_id,
            sort_key,
            digest,
            octet_length(text).cast("bigint").alias("n_bytes"),
        )
        self._steps = _steps(hashed_turns)
        lengths = self._steps.filter(col("depth") == 1).select("conv_id", "length")
        if conversations is not None:
            lengths = (
                lengths.union(conversations.select(conv_id, lit(0)))
                .groupBy("conv_id")
                .agg(F.max("length"))
            )
        root_columns = {"node": lit(ROOT), "depth": lit(0), "n_bytes": lit(0)}
        root_visits = materialize(lengths.toDF("conv_id", "length")).withColumns(
            root_columns
        )
        visits = self._steps.unionByName(root_visits, allowMissingColumns=True)
        self.ends = visits.filter(col("depth") == col("length")).select(
            "conv_id", "node"
        )
        self.nodes = _roll_up_visits(visits, max_task_nodes)

    def last_turns(self) -> DataFrame:
        """Return the last ``role`` and ``text`` of each non-root ``node``, the only content the trie must store."""
        nodes = self._steps.select("node", "digest").distinct()
        return nodes.join(
            self._contents.dropDuplicates(["digest"]).hint("merge"), "digest"
        ).drop("digest")


def with_turn_depth(turns: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add each turn's 1-based ``depth`` and its conversation's ``length``. The input is scanned more than once.

    Conversations too long for one task use a range-partitioned sort instead of a window.
    """
    oversized = (
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > MAX_TURNS_PER_TASK)
        .drop("count")
    )
    skewed_ids, metrics = materialize_with_metrics(
        oversized, bytes=estimate_memory_bytes(oversized.schema)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*order)
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "depth": row_number().over(turn_window).cast("bigint"),
        "length": count("*").over(full_window),
    }
    if not metrics["bytes"]:
        return turns.withColumns(columns)
    skewed_ids = with_join_hint(skewed_ids, metrics["bytes"])
    skewed_turns, regular_turns = (
        join_null_safe(turns, skewed_ids, ["conv_id"], how) for how in ("semi", "anti")
    )
    numbered = with_running_total(
        skewed_turns.withColumn("one", lit(1)), ["conv_id"], order, "one"
    )
    return regular_turns.withColumns(columns).union(
        numbered.select(*turns.columns, col("before") + 1, "total")
    )


def _digest(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


@stores_result
def _steps(digested: DataFrame) -> DataFrame:
    return _with_nodes(
        with_turn_depth(materialize(digested), ["order", "digest"]).drop("order")
    )


def _with_nodes(steps: DataFrame, level: int = 0) -> DataFrame:
    """Add the ``node`` and ``parent`` ids for each step of a conversation.

    Digests are chained within blocks of steps. For longer conversations, the blocks are processed recursively as the
    steps of the next level, which gives each block its entry and exit nodes.
    """
    steps, metrics = materialize_with_metrics(
        steps, longest=zeroifnull(F.max("length"))
    )
    columns = steps.columns
    block_keys = ["conv_id", "block"]
    steps = steps.withColumn("block", expr(f"(depth - 1) div {TURNS_PER_BLOCK} + 1"))
    entry_id, exit_id = lit(ROOT), lit(None)
    if metrics["longest"] >= TURNS_PER_BLOCK:
        ordered_digests = array_sort(collect_list(struct("depth", "digest")))[
            "digest"
        ].cast("array<string>")
        length = ceil(F.max("length") / TURNS_PER_BLOCK).alias("length")
        blocks = steps.filter(col("length") >= TURNS_PER_BLOCK).groupBy(
            "conv_id", col("block").alias("depth")
        )
        blocks = blocks.agg(
            _digest(concat_ws("", ordered_digests)).alias("digest"), length
        )
        endpoints = (
            _with_nodes(blocks, level + 1)
            .select("conv_id", "depth", "parent", "node")
            .toDF(*block_keys, "entry", "exit")
        )
        steps = join_null_safe(steps, materialize_lookup(endpoints), block_keys, "left")
        entry_id = coalesce("entry", entry_id)
        exit_id = when(col("depth") % TURNS_PER_BLOCK == 0, col("exit"))

    block_window = Window.partitionBy(*block_keys).orderBy("depth")
    prefix = collect_list(col("digest").cast("string")).over(block_window)
    chained = steps.withColumn(
        "node",
        coalesce(exit_id, _digest(concat_ws(":", lit(level), F.hex(entry_id), prefix))),
    )
    return chained.select(
        *columns,
        "node",
        coalesce(lag("node").over(block_window), entry_id).alias("parent"),
    )


@stores_result
def _roll_up_visits(visits: DataFrame, max_task_nodes: int) -> DataFrame:
    """Aggregate visits by node. A node's weight is its subtree's visit count, derived from conversation lengths."""
    nodes = visits.groupBy("node", "parent", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if(col("depth") == col("length")).alias("n_ends"),
        F.sum(col("length") - col("depth") + 1).alias("weight"),
    )
    nodes = materialize(nodes)

    # A node with one conversation has at most one child, with the same conv_id, so only shared nodes need a lookup.
    shared = materialize_lookup(
        nodes.filter(col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "smallest")
    )
    child_counts = (
        nodes.join(shared, "parent", "semi")
        .groupBy(col("parent").alias("node"))
        .count()
    )
    n_children = coalesce("count", col("n_convs") - col("n_ends"))
    node_stats = (
        nodes.join(shared, "parent", "left")
        .join(materialize_lookup(child_counts), "node", "left")
        .select(
            *("node", "parent", "depth", "conv_id"),
            when(col("depth") > 0, coalesce("smallest", "conv_id")).alias(
                "parent_conv_id"
            ),
            *("n_convs", "n_ends", n_children.alias("n_children"), "n_bytes"),
            (n_children == 0).cast("bigint").alias("n_leaves"),
            ((col("n_convs") - 1) * col("n_bytes")).alias("saved_bytes"),
            *("weight", col("conv_id").alias("walk"), lit(ROOT).alias("component")),
        )
    )
    paths = visits.select(col("conv_id").alias("walk"), "parent", "node")
    return subtree_totals(
        materialize(node_stats), paths, ["n_leaves", "saved_bytes"], max_task_nodes
    )
