"""Tests for the CLI, running jobs in sequence on shared tables. All personal data is synthetic."""

import pytest

from cloakroom.cli import main
from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.sources.tables import Warehouse
from tests.helpers import read_stored_values, write_files


def run_job(job, **options):
    main(
        [
            job,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ),
        ]
    )


def test_landing_folder_end_to_end(spark, odd, frame, tmp_path, capsys):
    csv_lines = [
        "ID,NAME_,EMAIL",
        "1,Ada Stone,ada@mail.test",
        "2,Bo Reed,bo@mail.test",
        ",No Id,none@mail.test",
    ]
    landing_dir = write_files(tmp_path / "in", {"a.csv": csv_lines})
    warehouse_dir = tmp_path / "tables"
    requests_dir = tmp_path / "asked"
    stream_dir = write_files(
        tmp_path / "later",
        {"b.csv": ["EMAIL;ID;FAX", "cy@mail.test;3;5", "ada@post.test;1;"]},
    )
    frame("privacy_requests", [(1, 1, None, "erase")]).write.parquet(str(requests_dir))

    run_job(
        "deidentify",
        warehouse=warehouse_dir,
        folder=landing_dir,
        words=f"{odd.dir}/fake_words.parquet",
    )
    run_job(
        "watch",
        warehouse=warehouse_dir,
        folder=stream_dir,
        checkpoint=tmp_path / "checkpoint",
    )
    run_job("rotate", warehouse=warehouse_dir)
    run_job(
        "erase",
        warehouse=warehouse_dir,
        requests=requests_dir,
        folder=landing_dir,
        other_tables="comparison",
    )
    capsys.readouterr()
    run_job("audit", warehouse=warehouse_dir)
    assert {"|ok|2|", "|no_key|2|"} <= set(
        capsys.readouterr().out.replace(" ", "").split()
    )

    protected_df, keys_df = (
        Warehouse(spark, str(warehouse_dir)).table(name).read()
        for name in ("protected", "keys")
    )
    decrypted_df = with_decrypted_column(protected_df, keys_df, "email").select(
        "id", "name_", "email"
    )
    assert sorted(decrypted_df.collect()) == [(1, None, None)] * 2 + [
        (2, "Bo Reed", "bo@mail.test"),
        (3, None, "cy@mail.test"),
    ]
    assert "Ada" not in (tmp_path / "in" / "a.csv").read_text()
    assert not read_stored_values(warehouse_dir) & {"Ada Stone", "ada@mail.test"}


def test_forget_erases_customer_identified_only_by_email(frame, tmp_path):
    csv_lines = [
        "ID,NAME_,EMAIL",
        "1,Ada Stone,ada@mail.test",
        ",Ada Stone,Ada@mail.test",
        "2,Bo Reed,bo@mail.test",
    ]
    landing_dir = write_files(tmp_path / "in", {"a.csv": csv_lines})
    warehouse_dir = tmp_path / "tables"
    requests_dir = tmp_path / "asked"
    frame("privacy_requests", [(1, None, "ADA@mail.test", "erase")]).write.parquet(
        str(requests_dir)
    )
    run_job("protect", warehouse=warehouse_dir, folder=landing_dir, separator=",")
    run_job(
        "forget",
        warehouse=warehouse_dir,
        requests=requests_dir,
        folder=landing_dir,
        other_tables="rejected",
    )
    assert (tmp_path / "in" / "a.csv").read_text().splitlines() == [
        csv_lines[0],
        csv_lines[3],
    ]
    assert read_stored_values(warehouse_dir) & {"Ada Stone", "Bo Reed"} == {"Bo Reed"}


def test_keys_can_be_stored_in_separate_warehouse(tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"a.csv": ["ID,EMAIL", "1,ada@mail.test"]}
    )
    run_job(
        "protect",
        warehouse=tmp_path / "tables",
        key_warehouse=tmp_path / "vault",
        folder=landing_dir,
    )
    customer_values = read_stored_values(tmp_path / "tables")
    key_values = read_stored_values(tmp_path / "vault")
    assert (
        customer_values & key_values == {1} and "ada@mail.test" not in customer_values
    )


def test_watch_protects_same_columns_as_initial_load(tmp_path):
    initial_dir, stream_dir = (
        write_files(tmp_path / name, {"a.csv": ["ID,NAME_", "1,Ada Stone"]})
        for name in ("first", "later")
    )
    run_job(
        "protect", warehouse=tmp_path / "tables", folder=initial_dir, columns="name_"
    )
    run_job(
        "watch",
        warehouse=tmp_path / "tables",
        folder=stream_dir,
        checkpoint=tmp_path / "checkpoint",
    )
    assert "Ada Stone" not in read_stored_values(tmp_path / "tables")


def test_merge_then_purge(given, odd, warehouse):
    customers = warehouse.table("protected").save(given("protected_customers"))
    warehouse.table("keys").save(given("encryption_keys"))
    run_job(
        "merge",
        warehouse=warehouse.location,
        updates=f"{odd.dir}/customer_updates.parquet",
    )
    run_job(
        "purge",
        warehouse=warehouse.location,
        activity=f"{odd.dir}/customer_records.parquet",
        cutoff="2024-06-01",
    )
    assert (
        customers.read()
        .filter("id IS NOT NULL AND updated_at < '2024-06-01'")
        .isEmpty()
    )
    assert not customers.read().filter("update_id IS NOT NULL").isEmpty()


def test_missing_folder_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="cloakroom: cannot read"):
        run_job("protect", warehouse=tmp_path / "tables", folder=tmp_path / "nowhere")
