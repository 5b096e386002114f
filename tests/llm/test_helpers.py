import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from cityloom.llm import varints
from cityloom.llm.arrays import offsets_from_sizes
from cityloom.llm.batches import map_groups
from cityloom.llm.components import connected_components, local_connected_components
from cityloom.llm.hashing import RollingHasher
from cityloom.llm.rows import text_of, with_struct_fields
from cityloom.runtime import create_local_df
from tests.llm.corpus import reference_connected_components
from tests.support import as_tuples


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1), min_size=1, max_size=8).map(sorted),
        min_size=1,
        max_size=5,
    )
)
def test_varint_encoding_round_trips(sorted_lists):
    values = np.array(sum(sorted_lists, []))
    offsets = offsets_from_sizes(list(map(len, sorted_lists)))
    for pack, unpack in (varints.pack, varints.unpack), (
        varints.pack_rising,
        varints.unpack_rising,
    ):
        assert [part.tolist() for part in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_word_hash_is_independent_of_position():
    hashes, counts = RollingHasher().words(pa.array(["Été  b", "", "c\tb\nété"]))
    assert counts.tolist() == [2, 0, 3]
    assert hashes[0] == hashes[4] and hashes[1] == hashes[3] and len(set(hashes)) == 3


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_connected_components_use_smallest_node_as_root(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    expected = {
        node: root
        for node, root in enumerate(reference_connected_components(30, edges))
        if node != root
    }
    assert dict(zip(nodes, roots)) == expected


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    path = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(130, 199)),
        (125, 125),
        (121, 122),
        (122, 121),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node bigint, other bigint")
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(200, edges))
        if node != root
    ]
    assert sorted(as_tuples(components_df)) == expected


def test_groups_are_not_split_across_arrow_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield pa.record_batch({"size": np.diff(offsets)})

    df = spark.range(49_000).select((col("id") % 7).alias("key"))
    assert (
        as_tuples(map_groups(df, ["key"], compute_group_sizes, "size bigint"))
        == [(7000,)] * 7
    )


def test_struct_fields_overwrite_only_matching_columns(spark):
    df = spark.sql(
        "SELECT 1 AS score, 2 AS _RESULT_0, 3 AS twin, 4 AS twin, CAST(X'41FF' AS STRING) AS `a.b`"
    )
    result_df = with_struct_fields(df, struct(text_of("a.b").alias("score")))
    assert result_df.columns == df.columns
    assert tuple(result_df.first())[:4] == ("A�", 2, 3, 4)
