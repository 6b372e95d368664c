"""Tests for source readers, the text file sink and scratch directories. All personal data is synthetic."""

import gzip
import os
import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, lit, when

from cloakroom.errors import CloakroomError, SourceError
from cloakroom.functions.delimited import split_fields
from cloakroom.operators.profiling import compute_file_fingerprints
from cloakroom.plans.incremental_load import load_new_files
from cloakroom.queries.landing import list_landing_files
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.formats import read_source
from cloakroom.sources.landing import (
    LandingFiles,
    list_files,
    restore_folder,
    scan_lines,
)
from cloakroom.sources.scratch import ScratchDir, get_checkpoint_dir
from cloakroom.sources.text_files import write_text_files
from tests.helpers import (
    assert_same_rows,
    index_by,
    get_final_plan,
    collect_rows,
    split_line,
    write_files,
)
from tests.odd_tables import LANDING_FILES


def test_split_fields_matches_csv_module(frame):
    rng = random.Random(1)
    alphabet = 'a ,;|\t^"""\\\r'
    cases = [
        ("".join(rng.choices(alphabet, k=rng.randint(1, 12))), rng.choice(",;|\t^\\"))
        for _ in range(3_000)
    ]
    cases.append(('"' + 'long ""text"", ' * 20_000 + '",b', ","))
    df = frame("line string, separator string", cases).select(
        "*", split_fields(col("line"), col("separator"))
    )
    for line, separator, fields in df.collect():
        assert fields == split_line(line, separator)


@pytest.mark.parametrize("concatenates", [True, False])
def test_large_file_preserves_line_order_with_or_without_concat(
    spark, tmp_path, monkeypatch, concatenates
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: concatenates)
    file_name = when(col("id") < 3_000, "large.txt").otherwise(
        concat(col("id") % 5, lit(".txt"))
    )
    lines_df = spark.range(3_050).select(
        file_name.alias("file_name"), "id", col("id").cast("string").alias("line")
    )
    with mock.patch.object(
        FileSystem, "concatenate", autospec=True, side_effect=FileSystem.concatenate
    ) as concat_spy:
        write_text_files(
            lines_df.repartition(3), str(tmp_path), order=["id"], part_lines=100
        )
    assert concat_spy.call_count == int(concatenates) and len(os.listdir(tmp_path)) == 6
    assert (tmp_path / "large.txt").read_text().split() == list(map(str, range(3_000)))


def test_restored_folder_matches_archived_files(given, tmp_path):
    restore_folder(given("landing_lines"), str(tmp_path))
    restored = {path.name: path.read_bytes().decode() for path in tmp_path.iterdir()}
    assert restored == {
        name: "".join(f"{line}\n" for line in lines)
        for name, lines in LANDING_FILES.items()
    }


def test_restore_folder_rejects_path_traversal(frame, tmp_path):
    with pytest.raises(SourceError, match="bare file name"):
        restore_folder(
            frame("landing_lines", [("../escaped.csv", 1, "ID")]),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "escaped.csv").exists()


def test_list_files_includes_all_files_and_skips_subfolders(spark, tmp_path):
    folder = write_files(
        tmp_path / "in [x]", {"a b.csv": ["ID"], "empty.csv": [], "_note": ["x"]}
    )
    write_files(Path(folder) / "sub", {"deeper.csv": ["ID"]})
    sizes = {
        row["file_name"]: row["size_bytes"]
        for row in collect_rows(list_files(spark, folder))
    }
    assert sizes == {"a b.csv": 3, "empty.csv": 0, "_note": 2}


def test_listed_paths_can_be_read(spark, odd):
    for row in collect_rows(list_landing_files(spark, odd.dir)):
        assert os.path.getsize(row["path"].removeprefix("file:")) == row["size_bytes"]


def test_extra_columns_are_preserved_by_name(spark, tmp_path):
    records_df = LandingFiles.open(
        spark, write_files(tmp_path, LANDING_FILES)
    ).records()
    (row,) = collect_rows(
        records_df.filter(col("file_name") == "20250106_late_header.csv").drop(
            "file_name"
        )
    )
    extras = {"a.b": "x;y", "source_": "e", "source_file_name": "f", "source__key": "k"}
    assert {name: value for name, value in row.items() if value} == {
        "id": 5,
        "email": "user5@mail.test",
        **extras,
    }


def test_large_file_reads_match_with_many_splits_and_no_broadcast(
    spark, tmp_path, configure
):
    lines = ["", *[" " * 50] * 40, "NAME_;ID", *(f"name {i};{i}" for i in range(2_000))]
    swapped = [*lines[:100], lines[-1], *lines[101:-1], lines[100]]
    folder = write_files(tmp_path, {"a.csv": lines, "b.csv": lines, "c.csv": swapped})
    scratch = ScratchDir(spark, "test")
    baseline = index_by(
        "file_name",
        compute_file_fingerprints(LandingFiles.open(spark, folder), scratch),
    )
    assert (
        baseline["a.csv"]["fingerprint"]
        == baseline["b.csv"]["fingerprint"]
        != baseline["c.csv"]["fingerprint"]
    )

    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    landing = LandingFiles(scan_lines(spark, folder), scratch, broadcast_bytes=0)
    records_df = landing.records().select("name_", "id")
    assert_same_rows(
        records_df, [{"name_": f"name {i}", "id": i} for i in range(2_000)] * 3
    )
    assert "Broadcast" not in get_final_plan(records_df)
    assert (
        index_by("file_name", compute_file_fingerprints(landing, scratch)) == baseline
    )


def test_headers_are_still_skipped_after_split_settings_change(
    spark, tmp_path, configure
):
    files = {
        f"{i}.csv": ["ID,NAME_", *(f"{row_id},name" for row_id in range(50 * i))]
        for i in range(12)
    }
    original_conf = spark.conf.getAll
    records_df = LandingFiles.open(spark, write_files(tmp_path, files)).records()
    assert spark.conf.getAll == original_conf
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.minPartitionNum": 3}
    )
    assert records_df.groupBy("name_").count().collect() == [
        ("name", 50 * sum(range(12)))
    ]


@pytest.mark.parametrize("name", ["_b.csv", ".b.csv"])
def test_hidden_data_file_raises_error_with_file_name(spark, warehouse, tmp_path, name):
    folder = write_files(tmp_path / "in", {"a.csv": ["ID", "1"], "_SUCCESS": []})
    assert LandingFiles.open(spark, folder).records().count() == 1
    write_files(tmp_path / "in", {name: ["ID", "2"]})
    with pytest.raises(SourceError, match=name):
        LandingFiles.open(spark, folder)
    with pytest.raises(SourceError, match=name):
        load_new_files(folder, warehouse.table("customers"), warehouse.table("ledger"))


@pytest.mark.parametrize("read", [LandingFiles.open, read_source, list_files])
def test_missing_folder_logs_and_raises(spark, tmp_path, caplog, read):
    with pytest.raises(SourceError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))
    assert f"cannot read {tmp_path / 'nowhere'}" in caplog.text


def test_empty_and_unreadable_folders_raise(spark, tmp_path):
    with pytest.raises(SourceError, match="no file"):
        LandingFiles.open(spark, str(tmp_path))
    # Deliberately truncate the gzip file to make it unreadable.
    (tmp_path / "broken.csv.gz").write_bytes(gzip.compress(b"ID\n1\n")[:12])
    with pytest.raises(SourceError, match="broken.csv.gz"):
        LandingFiles.open(spark, str(tmp_path))


def test_reader_infers_schema_but_keeps_pii_as_strings(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": ["ID;TCNUMBER;TelNr;Seen", "1;01234567890;+9991;2024-01-31"]},
    )
    df = read_source(spark, folder, delimiter=";")
    assert df.dtypes == [
        ("ID", "int"),
        ("TCNUMBER", "string"),
        ("TelNr", "string"),
        ("Seen", "date"),
    ]
    assert df.first()[:3] == (1, "01234567890", "+9991")
    assert {
        dtype
        for _, dtype in read_source(
            spark, folder, delimiter=";", inferSchema=False
        ).dtypes
    } == {"string"}


def test_reader_rejects_inconsistent_column_order(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.csv": ["EMAIL,CITY", "a@mail.test,X"],
            "b.csv": ["CITY,EMAIL", "Y,b@mail.test"],
        },
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_source(spark, folder).collect()


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path, configure
):
    folder = write_files(tmp_path, {"other.txt": ["stays"]})
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": folder,
        }
    )
    with ScratchDir(spark, "test") as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.folder).parent == tmp_path
    assert os.listdir(tmp_path) == ["other.txt"]


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(CloakroomError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
