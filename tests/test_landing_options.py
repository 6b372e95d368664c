"""Landing folders with custom separators, string ids, typed columns or wide schemas. All personal data is fictional."""

import datetime
import re
from collections import defaultdict

import pytest

from cloakroom.errors import SchemaMismatchError, SourceError
from cloakroom.functions.fakes import NameWords
from cloakroom.operators.comparison import compare_landing
from cloakroom.operators.encryption import decrypt_table
from cloakroom.operators.masking import read_policy
from cloakroom.plans.protection import protect_folder
from cloakroom.plans.typed_load import load_typed
from cloakroom.queries import landing
from cloakroom.schema import PERSONAL_COLUMNS
from cloakroom.sources.landing import LandingFiles
from tests.helpers import (
    assert_same_rows,
    select_fields,
    collect_rows,
    split_line,
    write_files,
)


@pytest.mark.parametrize("separator, header", [("|", "ID"), ("\t", "Customer Ref")])
def test_protect_folder_round_trips_with_text_ids(
    warehouse, tmp_path, separator, header
):
    lines = [
        f"EMAIL|{header}",
        "a,b@mail.test|007",
        '"c|d@mail.test"|7',
        "e@mail.test|c0ffee-1",
        "f@mail.test|",
    ]
    folder = write_files(
        tmp_path / "in", {"a.csv": [line.replace("|", separator) for line in lines]}
    )
    customers, keys, quarantine = tables = [
        warehouse.table(name) for name in ("customers", "keys", "aside")
    ]
    with pytest.raises(SourceError, match="a.csv"):
        protect_folder(folder, *tables, text_id=header)
    assert not keys.exists()

    protect_folder(folder, *tables, separator=separator, text_id=header)
    issued_keys = collect_rows(keys.read())
    subject_column = header.lower()
    protect_folder(folder, *tables, separator=separator, text_id=header)
    assert_same_rows(keys.read(), issued_keys)
    decrypted = decrypt_table(
        customers.read(), keys.read(), subject=subject_column
    ).select(subject_column, "email")
    expected = {
        "007": "a,b@mail.test",
        "7": f"c{separator}d@mail.test",
        "c0ffee-1": "e@mail.test",
    }
    assert dict(decrypted.collect()) == expected
    assert [row.email for row in quarantine.read().collect()] == ["f@mail.test"]


def test_text_ids_are_rejected_when_key_table_has_numeric_ids(
    given, warehouse, tmp_path
):
    keys = warehouse.table("keys").save(given("encryption_keys"))
    folder = write_files(tmp_path / "in", {"a.csv": ["ID,EMAIL", "007,a@mail.test"]})
    with pytest.raises(SchemaMismatchError):
        protect_folder(
            folder,
            warehouse.table("customers"),
            keys,
            warehouse.table("aside"),
            text_id="id",
        )


def test_typed_load_unifies_types_across_files_and_preserves_leading_zeros(
    spark, warehouse, tmp_path
):
    files = {
        "a.csv": [
            "ID,TELNR,Visits,ZIP,Size,Seen,visits",
            "1,0123,3,10115,1,0999-01-31,x",
            "2,too,few",
        ],
        "b.csv": ["zip,size,balance", "01067,2.5,3000000000"],
    }
    customers = warehouse.table("customers").save(spark.range(1))
    quarantine = warehouse.table("quarantine")
    load_typed(
        LandingFiles.open(spark, write_files(tmp_path / "in", files)),
        customers,
        quarantine,
    )
    expected = dict(
        telnr="string",
        visits="int",
        zip="string",
        size="double",
        seen="date",
        balance="bigint",
    )
    assert dict(customers.read().dtypes).items() >= expected.items()
    assert {row.zip for row in customers.read().collect()} == {"10115", "01067"}
    assert quarantine.read().collect() == [("a.csv", "2,too,few")]


def infer_column_type(values):
    def is_date(text):
        try:
            return datetime.date.fromisoformat(text).isoformat() == text
        except ValueError:
            return False

    if all(re.fullmatch("(?!0[0-9])-?[0-9]+", value) for value in values):
        for type_name, bound in (
            ("int", 2**31),
            ("bigint", 2**63),
            ("decimal", 10**38),
        ):
            if all(-bound <= int(value) < bound for value in values):
                return type_name
    if all(re.fullmatch(r"(?!0[0-9])-?[0-9]+(\.[0-9]+)?", value) for value in values):
        return "double"
    return "date" if all(map(is_date, values)) else "string"


def test_load_typed_customer_table(spark, data):
    files = defaultdict(list)
    rows_by_column = defaultdict(list)
    for line in sorted(data["landing_lines"], key=lambda line: line["line_no"]):
        text = line["line_text"].removesuffix("\r")
        files[line["file_name"]] += [text] if text.strip(" ") else []
    field_counts = [
        [len(split_line(line, ";" if ";" in lines[0] else ",")) for line in lines]
        for lines in files.values()
    ]
    for row, is_well_formed in zip(
        data.landed,
        (n == counts[0] for counts in field_counts for n in counts[1:]),
        strict=True,
    ):
        for name in (
            set(row) - {"", "id", "file_name", *PERSONAL_COLUMNS}
            if is_well_formed
            else ()
        ):
            if row[name] is not None:
                rows_by_column[name].append(row)
    expected = [
        select_fields(row, "file_name", "id")
        | {
            "column_name": name,
            "stored_type": dtype,
            "text_value": row[name] if dtype == "string" else None,
        }
        | {
            "date_value": (
                datetime.date.fromisoformat(row[name]) if dtype == "date" else None
            )
        }
        | {"number_value": None if dtype in ("date", "string") else float(row[name])}
        for name, rows in rows_by_column.items()
        for dtype in [infer_column_type([row[name] for row in rows])]
        for row in rows
    ]
    assert_same_rows(
        landing.load_typed_customer_table(spark, data.dir).filter(
            "column_name != 'file_name'"
        ),
        expected,
    )


def test_audit_copy_pairs_original_and_fake_values(spark, data):
    result = collect_rows(landing.build_landing_audit_copy(spark, data.dir))
    original_columns = [f"original_{name}" for name in PERSONAL_COLUMNS]
    expected = (
        select_fields(row, "file_name", "id")
        | dict(zip(original_columns, map(row.get, PERSONAL_COLUMNS)))
        for row in data.landed
    )
    assert_same_rows(
        (select_fields(row, "file_name", "id", *original_columns) for row in result),
        expected,
    )
    for name in PERSONAL_COLUMNS:
        files_with_column = {row["file_name"] for row in data.landed if name in row}
        mapping = {
            (row["file_name"], row[f"original_{name}"], row[name]) for row in result
        }
        assert len(mapping) == len({entry[:2] for entry in mapping})
        assert all(
            (fake not in (None, original)) == (file in files_with_column)
            for file, original, fake in mapping
        )


def test_size_limits_are_configurable(spark, given, anonymizer, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ["ID,A,B,C", "1,a,b,c"]})
    landing_files = LandingFiles.open(spark, folder, max_columns=3)
    assert (
        landing_files.standard_records().count()
        == compare_landing(landing_files, anonymizer).count()
        == 1
    )
    over_limit_actions = {
        "max_columns": landing_files.records,
        "max_words": lambda: NameWords.from_table(given("fake_words"), max_words=10),
        "max_rules": lambda: read_policy(given("column_rules"), max_rules=2),
    }
    for parameter, action in over_limit_actions.items():
        with pytest.raises(SourceError, match=parameter):
            action()
