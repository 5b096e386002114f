import pytest
from pyspark.sql.functions import col, raise_error, when

from cityloom.runtime import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
    create_local_df,
    create_arrow_table,
)
from cityloom.sources import filesystem
from cityloom.sources.csv_files import read_csv_files
from cityloom.sources.formats import write_files
from cityloom.sources.run_log import JobFailedError, JobRun, read_run_history
from cityloom.sources.tables import UnknownTable, read_table
from cityloom.sources.warehouse import InternalTableName
from tests.support import as_tuples, assert_same_rows


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).select(
        when(col("id") < 90, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_table_can_be_overwritten_from_its_own_snapshot(spark, warehouse):
    assert warehouse.replace("numbers", spark.range(3)) == 3
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", snapshot_df.withColumn("id", col("id") * 10))
    assert_same_rows(warehouse.read("numbers"), [(0,), (10,), (20,)])
    assert_same_rows(snapshot_df, [(0,), (1,), (2,)])
    assert len(warehouse.obsolete_folders("numbers")) == 1


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="stop"):
        getattr(warehouse, write)("numbers", create_failing_df(spark))
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_append_skips_duplicate_batches(spark, warehouse):
    assert [
        warehouse.append("numbers", spark.range(2), batch=batch_id)
        for batch_id in (0, 1, 1, 0)
    ] == [2, 2, 0, 0]
    assert warehouse.read("numbers").count() == 4


def test_appended_columns_match_by_name(spark, warehouse):
    warehouse.replace("pairs", create_local_df(spark, [(1, "x")], "a bigint, b string"))
    warehouse.append("pairs", create_local_df(spark, [("y", 2)], "b string, a int"))
    warehouse.append("pairs", create_local_df(spark, [("z",)], "b string"))
    extra_column_df = create_local_df(spark, [(4, 0.5)], "a int, c double")
    with pytest.raises(ValueError, match="no column c"):
        warehouse.append("pairs", extra_column_df)
    warehouse.append("pairs", extra_column_df, add_columns=True)
    assert_same_rows(
        warehouse.read("pairs"),
        [(1, "x", None), (2, "y", None), (None, "z", None), (4, None, 0.5)],
    )


def test_replace_partitions_preserves_files_of_other_partitions(spark, warehouse):
    schema = "part string, value int"
    warehouse.replace(
        "parts",
        create_local_df(spark, [("a", 1), ("b", 2), ("c", 3), (None, 4)], schema),
        partition_by="part",
    )
    original_files = {
        path for path in warehouse.read("parts").inputFiles() if "part=a" in path
    }
    for _ in range(2):
        warehouse.replace_partitions(
            "parts",
            create_local_df(spark, [("b", 5), ("d", 6)], schema),
            ["b", "c", "d"],
        )
    assert_same_rows(warehouse.read("parts"), [("a", 1), ("b", 5), ("d", 6), (None, 4)])
    assert original_files == {
        path for path in warehouse.read("parts").inputFiles() if "part=a" in path
    }


def test_unknown_and_unsafe_table_names_raise(spark, warehouse, sample_dir):
    with pytest.raises(UnknownTable):
        warehouse.read("absent")
    with pytest.raises(UnknownTable):
        read_table(spark, sample_dir, "absent")
    with pytest.raises(ValueError, match="table name"):
        read_table(spark, sample_dir, "../outside")


def test_table_names_cannot_escape_warehouse_root_or_collide_with_internal_tables(
    warehouse, tmp_path
):
    names = [
        "../outside",
        "/root",
        "A b",
        "_bookkeeping",
        "a*b",
        "run_log",
        InternalTableName("run_log"),
    ]
    for i, name in enumerate(names):
        warehouse.append(name, create_arrow_table([(i,)], "n int"))
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]
    assert [warehouse.read(name).first().n for name in [*names, "a B"]] == [
        *range(len(names)),
        2,
    ]
    assert warehouse.data_names() == names[:-1] and warehouse.names() == names


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_csv_round_trip_preserves_special_characters_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        '"',
        '\\"',
        '""',
        "NULL",
        "\n",
        "#x",
        '","',
        "北 🙂",
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, number int, last string"
    write_files(create_local_df(spark, rows, schema), str(tmp_path / "csv"), "csv")
    assert_same_rows(
        read_csv_files(spark, str(tmp_path / "csv"), schema),
        [(*row, None) for row in rows],
    )


def test_job_run_logs_every_step_and_skips_steps_downstream_of_failure(warehouse):
    run = JobRun(warehouse, "job")
    run.step("first", lambda: 3)
    run.step("broken", lambda: 1 // 0, after=["first"])
    run.step("dependant", lambda: 1, after=["broken"])
    run.step("other", lambda: 2, after=["first"])
    logged_steps = as_tuples(
        read_run_history(warehouse, latest=3).select(
            "step_name", "status", "rows_processed"
        )
    )
    assert logged_steps == [
        ("other", "completed", 2),
        ("dependant", "skipped", None),
        ("broken", "error", None),
    ]
    assert run.status == "partial_failure"
    with pytest.raises(JobFailedError, match="ZeroDivisionError"):
        run.check()


def test_run_history_is_not_truncated_when_filtered_by_run(warehouse):
    run = JobRun(warehouse, "job")
    for step in range(60):
        run.step(f"step_{step}", lambda: 1)
    assert (
        read_run_history(warehouse, runs=[run]).count(),
        read_run_history(warehouse).count(),
    ) == (60, 50)


def test_many_batches_are_compacted_and_committed_exactly_once(warehouse, monkeypatch):
    for batch_id in [*range(200), 199, 191, 3]:
        warehouse.append(
            "numbers", create_arrow_table([(batch_id,)], "n bigint"), batch=batch_id
        )
    assert len(warehouse.folders("numbers")) == 12 + 8
    assert len(warehouse.obsolete_folders("numbers")) == 192
    is_file_calls = []
    original_is_file = filesystem.is_file
    monkeypatch.setattr(
        filesystem,
        "is_file",
        lambda *args: is_file_calls.append(1) or original_is_file(*args),
    )
    monkeypatch.delattr(filesystem, "glob")
    assert_same_rows(
        warehouse.read("numbers"), [(batch_id,) for batch_id in range(200)]
    )
    assert len(is_file_calls) < 20


def test_compaction_preserves_table_and_partition_overwrites(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("cityloom.sources.warehouse._SQUASHED_AT_ONCE", 2)

    def make_df(*rows):
        return create_local_df(spark, rows, "part string, value int")

    for _ in range(4):
        warehouse.append(
            "parts", create_arrow_table([("old", 0)], "part string, value int")
        )
    warehouse.replace(
        "parts", make_df(("a", 1), ("b", 1), ("c", 1)), partition_by="part"
    )
    for value in range(2, 6):
        warehouse.replace_partitions("parts", make_df(("a", value)), ["a"])
    warehouse.replace_partitions("parts", make_df(), ["b"])
    warehouse.append("parts", make_df(("a", 6)))
    assert len(warehouse.folders("parts")) == 3
    assert_same_rows(warehouse.read("parts"), [("a", 5), ("a", 6), ("c", 1)])


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(unscoped_df)])
        scratch_file = scoped_df.inputFiles()[0]
    assert not filesystem.is_file(spark, scratch_file) and unscoped_df.count() == 3
