"""Tests for warehouse table writes, schema evolution and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cloakroom.errors import SchemaMismatchError, SourceError
from cloakroom.operators.skew import get_latest_by_key, skew_join
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.tables import Warehouse
from tests.helpers import read_stored_values
from tests.stops import Stopped, stopping


def values(table):
    return sorted(table.read().collect())


def newest(rows):
    return get_latest_by_key(rows, "id", ["version"])


def test_save_requires_replace_schema_to_change_schema(spark, warehouse):
    table = warehouse.table("numbers").save(spark.range(5)).save(spark.range(2))
    extra_column_df = spark.range(1).withColumn("extra", lit("x"))
    with pytest.raises(SchemaMismatchError):
        table.save(extra_column_df)
    assert values(table) == [(0,), (1,)]
    table.save(extra_column_df, replace_schema=True)
    assert spark.sql(f"SELECT extra FROM {table.sql_name}").collect() == [("x",)]


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_rewrite_can_read_and_overwrite_same_table(spark, tmp_path, format):
    table = (
        Warehouse(spark, str(tmp_path / "a place"), format=format)
        .table("numbers")
        .save(spark.range(3))
    )
    assert values(
        table.rewrite(lambda rows: rows.select((col("id") + 10).alias("more")))
    ) == [(10,), (11,), (12,)]
    assert table.rewrite(lambda rows: rows.filter("false")).read().columns == ["more"]


def test_rewrite_deletes_previous_versions(spark, warehouse, tmp_path):
    warehouse.table("numbers").save(spark.range(3)).rewrite(lambda rows: rows).rewrite(
        lambda rows: rows.filter("id = 1")
    )
    assert read_stored_values(tmp_path) == {1}


def test_failed_rewrite_or_save_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers").save(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.rewrite(lambda rows: rows.select((1 / col("id")).alias("id")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.save(
            spark.range(3).select((1 / col("id")).alias("id")), replace_schema=True
        )
    assert values(table) == [(0,), (1,), (2,)]


def test_rewrite_recovers_from_failure_during_overwrite(spark, warehouse):
    table = warehouse.table("numbers").save(spark.range(3))
    with pytest.raises(Stopped), stopping(after=1):
        table.rewrite(lambda rows: rows.filter("id > 0"))
    assert not list(Path(table.path.removeprefix("file:")).glob("*.parquet"))
    assert values(table) == [(1,), (2,)]
    assert values(table.append(spark.range(7, 8)).recover()) == [(1,), (2,), (7,)]


@pytest.mark.parametrize("moved", [0, 2, 4])
def test_replace_recovers_from_failure_while_moving_staged_files(
    spark, warehouse, monkeypatch, moved
):
    def move_then_fail(fs, targets):
        for source, target in list(targets.items())[:moved]:
            fs.move(source, target)
        raise Stopped

    table = warehouse.table("numbers").save(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "move_all", move_then_fail)
        table.replace(spark.range(10, 14, 1, 4))
    assert values(table) == values(table.recover()) == [(10,), (11,), (12,), (13,)]
    assert spark.table(table.sql_name).count() == 4


def test_append_evolves_schema_and_overwrites_existing_part(frame, warehouse):
    table = warehouse.table("loads").append(frame("id int", [(1,)]), part="first")
    for row_id in (2, 3):
        table.append(frame("`a b` string, id int", [("x", row_id)]), part="second")
    assert values(table) == [(1, None), (3, "x")]
    assert values(table.rewrite(lambda rows: rows.hint("rebalance"))) == [
        (1, None),
        (3, "x"),
    ]


def test_failed_first_append_does_not_create_table(spark, warehouse):
    table = warehouse.table("loads")
    with pytest.raises(Stopped), stopping(after=0):
        table.append(spark.range(1), part="first")
    assert not table.exists()
    assert values(table.append(spark.range(1), part="first")) == [(0,)]


def test_amend_rewrites_only_affected_files(spark, tmp_path):
    table = (
        Warehouse(spark, str(tmp_path / "a place"))
        .table("numbers")
        .save(spark.range(0, 40, 1, 4))
    )
    contents_before = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    table.amend(
        lambda rows: rows.filter("id < 21"),
        lambda rows: rows.filter("id >= 21").withColumn("seen", lit("x")),
    )
    expected = [(row_id, "x" if row_id < 30 else None) for row_id in range(21, 40)]
    assert sorted(spark.table(table.sql_name).collect()) == expected
    assert set(tmp_path.rglob("*.parquet")) == set(contents_before)
    assert (
        sum(path.read_bytes() == content for path, content in contents_before.items())
        == 1
    )
    assert (
        values(
            table.amend(
                lambda rows: rows.filter("id < 0"), lambda rows: rows.filter("false")
            )
        )
        == expected
    )


def test_amend_uses_one_task_per_file(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers").save(spark.range(0, 80, 1, 8))
    moved_files = []
    original_move = FileSystem.move

    def record_move(fs, source, target):
        moved_files.append(Path(source).name)
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", record_move)
    table.amend(
        lambda rows: rows.filter("id % 10 = 0"), lambda rows: rows.filter("id % 10 > 0")
    )
    assert sorted(
        int(name.split("-")[1]) for name in moved_files if name.startswith("part-")
    ) == list(range(8))
    assert values(table) == [(row_id,) for row_id in range(80) if row_id % 10]


def test_amend_splits_large_file_across_tasks(spark, warehouse, tmp_path):
    payload = expr("transform(sequence(1, 1000), n -> xxhash64(id, n))")
    table = warehouse.table("wide").save(
        spark.range(0, 5_000, 1, 1).withColumn("noise", payload)
    )
    table.amend(lambda rows: rows.filter("id < 2"), lambda rows: rows.filter("id >= 2"))
    assert [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ] == [2_499, 2_499]
    intact_df = table.read().filter(col("noise") == payload).select("id")
    assert sorted(intact_df.collect()) == [(row_id,) for row_id in range(2, 5_000)]


def test_amend_keeps_split_files_in_their_part_and_preserves_duplicates(
    spark, warehouse, tmp_path, as_on_a_cluster
):
    table = warehouse.table("loads")
    deletes_df = spark.range(1, 2)
    for part, kept_id in (("first", 7), ("second", None)):
        table.append(
            spark.range(0, 50, 1, 1).select(
                when(col("id") < 9, 1).otherwise(kept_id).alias("id")
            ),
            part,
        )
    table.amend(
        lambda rows: rows,
        lambda rows: skew_join(rows, deletes_df, "id", "left_anti"),
        piece_bytes=200,
    )
    assert dict(table.read().groupBy("id").count().collect()) == {7: 41, None: 41}
    assert (
        read_stored_values(tmp_path) == {7, None}
        and len(list(tmp_path.rglob("second/*.parquet"))) > 1
    )
    assert values(table.append(spark.sql("SELECT 8 AS id"), "second")) == [
        (7,)
    ] * 41 + [(8,)]


@pytest.mark.parametrize(
    ("format", "moved"), [("parquet", 0), ("parquet", 3), ("parquet", None), ("orc", 3)]
)
def test_amend_recovers_from_failure_while_moving_split_files(
    spark, tmp_path, monkeypatch, format, moved
):
    def move_then_fail(fs, targets):
        for source, target in list(targets.items())[:moved]:
            fs.move(source, target)
        raise Stopped

    location = str(tmp_path / "a place")
    table = (
        Warehouse(spark, location, format=format)
        .table("numbers")
        .save(spark.range(0, 40, 1, 4))
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "move_all", move_then_fail)
        table.amend(
            lambda rows: rows.filter("id < 30"),
            lambda rows: rows.filter("id > 11").withColumn("seen", lit("x")),
            piece_bytes=100,
        )
    # Simulate a new session where the table is not registered in the catalog.
    spark.sql(f"DROP TABLE {table.sql_name}")
    expected = [(row_id, "x" if row_id < 30 else None) for row_id in range(12, 40)]
    assert (
        values(table)
        == values(table.recover())
        == sorted(spark.table(table.sql_name).collect())
        == expected
    )
    all_files_df = spark.read.load(
        [str(path) for path in tmp_path.rglob("part-*")], format, "id long"
    )
    assert sorted(row.id for row in all_files_df.collect()) == list(range(12, 40))


def test_small_upsert_into_large_table_does_not_rewrite_files(
    spark, warehouse, tmp_path
):
    table = warehouse.table("states").upsert(
        spark.range(10_000).withColumn("version", lit(1)), "first", newest
    )
    before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    for version in (2, 3):
        table.upsert(
            spark.range(7, 8).withColumn("version", lit(version)), "second", newest
        )
    assert sorted(newest(table.read()).collect()) == [
        (row_id, 2 if row_id == 7 else 1) for row_id in range(10_000)
    ]
    after = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    assert after.items() > before.items() and {
        path.parent.name for path in after.keys() - before
    } == {"second"}


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_upsert_does_not_double_count_after_failed_compaction(spark, warehouse, writes):
    def upsert_batch(batch_id):
        batch_df = spark.range(3).withColumn("seen", lit(1))
        table.upsert(
            batch_df,
            f"batch_{batch_id}",
            lambda rows: rows.groupBy("id").agg(F.sum("seen").alias("seen")),
            2,
        )

    table = warehouse.table("counts")
    upsert_batch(0)
    upsert_batch(1)
    with pytest.raises(Stopped), stopping(after=writes):
        upsert_batch(2)
    assert sum(count for _, count in values(table)) == 6
    upsert_batch(2)
    upsert_batch(2)
    assert values(table) == [(row_id, count) for row_id in range(3) for count in (1, 2)]


def test_upsert_compacts_parts_once_they_exceed_base_table_size(spark, warehouse):
    table = warehouse.table("states")
    for version in range(9):
        table.upsert(
            spark.range(1).withColumn("version", lit(version)),
            f"batch_{version}",
            newest,
        )
    assert values(table) == [(0, 7), (0, 8)]


def test_tables_are_readable_without_catalog_entries(spark, frame, warehouse):
    warehouse.table("saved").save(spark.range(2))
    warehouse.table("appended").append(frame("a int", [(1,)]), "one").append(
        frame("a int, b int", [(2, 3)]), "two"
    )
    warehouse.table("upserted").upsert(
        frame("id int, version int", [(1, 1), (1, 2)]), "first", newest
    )
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    reopened = Warehouse(spark, warehouse.location)
    assert values(reopened.table("saved")) == [(0,), (1,)]
    assert values(reopened.table("appended")) == [(1, None), (2, 3)]
    assert values(reopened.table("upserted")) == [(1, 2)]


def test_table_name_conflict_raises_and_preserves_existing_table(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / subdir), database="default")
        for subdir in ("here 100%", "there")
    )
    first.table("taken").save(spark.range(1))
    with pytest.raises(SourceError, match="exists already"):
        second.table("taken")
    assert values(first.table("taken")) == [(0,)]


def test_rejects_missing_table_invalid_name_and_unsupported_format(warehouse):
    with pytest.raises(SourceError):
        warehouse.table("missing").read()
    with pytest.raises(ValueError, match="lower-case"):
        warehouse.table("../elsewhere")
    with pytest.raises(ValueError, match="parquet or orc"):
        Warehouse(warehouse.spark, warehouse.location, format="csv")
