"""Tests for the format, consistency and privacy of fake values. All personal data and seeds are synthetic."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, corr, count_distinct, spark_partition_id

from cloakroom.errors import MissingColumnError, SourceError
from cloakroom.functions import fakes
from cloakroom.functions.secret import Secret
from cloakroom.operators.anonymization import Anonymizer, apply_replacement_map
from cloakroom.operators.comparison import audit_copy, compare
from cloakroom.plans.copies import extend_replacement_map
from cloakroom.queries import anonymization, landing, streams
from cloakroom.schema import PERSONAL_COLUMNS
from tests.helpers import (
    assert_same_rows,
    index_by,
    select_fields,
    collect_rows,
    sha256,
)

FAKE_VALUE_PATTERNS = {
    "name_": r"[A-Za-z]+ [A-Za-z]+",
    "email": r"[a-z0-9]+(\.[a-z0-9]+)*@example\.(com|org|net)",
    "tcnumber": r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
    "telnr": r"\d{3}-\d{3}-\d{4}",
}


def assert_consistent_mapping(column, pairs, fake_nulls=False):
    """Assert that fakes are well formed, equal originals map to the same fake, and collisions are rare."""
    mapping = {}
    for original, fake in pairs:
        if original is None and not fake_nulls:
            assert fake is None
        else:
            assert (
                re.fullmatch(FAKE_VALUE_PATTERNS[column], fake)
                and mapping.setdefault(original, fake) == fake
            )
    collision_count = sum(
        count * (count - 1) // 2 for count in Counter(mapping.values()).values()
    )
    assert collision_count <= len(mapping) * (len(mapping) - 1) / 2 / 1000


def assert_anonymized(result, originals, row_id, fake_nulls=False):
    originals = {row[row_id]: row for row in originals}
    assert {row[row_id] for row in result} == set(originals)
    for column in result[0]:
        pairs = [
            (originals[row[row_id]][column.removeprefix("original_")], row[column])
            for row in result
        ]
        if column in PERSONAL_COLUMNS:
            assert_consistent_mapping(column, pairs, fake_nulls)
        else:
            assert all(before == after for before, after in pairs)


@pytest.mark.parametrize(
    "query, table, row_id",
    [
        (anonymization.anonymize_table, "customer_records", "record_id"),
        (anonymization.anonymize_keep_originals, "customer_records", "record_id"),
        (anonymization.anonymize_change_feed, "customer_updates", "update_id"),
    ],
)
def test_anonymization_preserves_rows_and_maps_values_consistently(
    spark, data, query, table, row_id
):
    result = collect_rows(query(spark, data.dir))
    assert len(result) == len(data[table])
    assert_anonymized(result, data[table], row_id)
    word_kinds = {row["word"]: row["word_kind"] for row in data["fake_words"]}
    assert {
        tuple(map(word_kinds.get, row["name_"].split()))
        for row in result
        if row["name_"]
    } == {("first", "last")}


@pytest.mark.parametrize(
    "query",
    [
        anonymization.fake_names,
        anonymization.fake_emails,
        anonymization.fake_national_ids,
        anonymization.fake_phones,
    ],
)
def test_single_column_queries_also_replace_nulls(spark, data, query):
    assert_anonymized(
        collect_rows(query(spark, data.dir)),
        data["customer_records"],
        "record_id",
        fake_nulls=True,
    )


def test_streaming_anonymization_matches_batch(spark, data):
    batch_df = (
        anonymization.anonymize_change_feed(spark, data.dir)
        .drop("received_at")
        .distinct()
    )
    assert_same_rows(streams.stream_anonymize_updates(spark, data.dir), batch_df)


def test_fakes_depend_on_the_seed_and_not_on_partitioning(given, anonymizer):
    records_df = given("customer_records").filter(col("email").isNotNull())
    baseline = index_by("record_id", anonymizer.anonymize(records_df))
    assert (
        index_by("record_id", anonymizer.anonymize(records_df.repartition(5)))
        == baseline
    )
    for reseeded in (
        Anonymizer(anonymizer.words, Secret("another seed")),
        Anonymizer(anonymizer.words),
    ):
        assert not any(
            row["email"] == baseline[row["record_id"]]["email"]
            for row in collect_rows(reseeded.anonymize(records_df))
        )


def test_columns_are_matched_regardless_of_case_and_type(frame, anonymizer):
    source_df = frame(
        "ID int, TCNUMBER bigint, `a.b` array<int>, Email string",
        [(1, 12345678901, [1], "ada@mail.test")],
    )
    anonymized_df = anonymizer.anonymize(source_df)
    assert anonymized_df.columns == source_df.columns
    (row,) = collect_rows(anonymized_df)
    assert (row["ID"], row["a.b"]) == (1, [1])
    assert re.fullmatch(
        FAKE_VALUE_PATTERNS["tcnumber"], row["TCNUMBER"]
    ) and re.fullmatch(FAKE_VALUE_PATTERNS["email"], row["Email"])


def test_rejects_invalid_rules_and_vocabularies(given, anonymizer):
    with pytest.raises(MissingColumnError):
        anonymizer.anonymize(given("customer_records"), {"emial": "email"})
    with pytest.raises(ValueError, match="unknown kinds"):
        anonymizer.anonymize(given("customer_records"), {"email": "mail"})
    with pytest.raises(SourceError):
        fakes.NameWords.from_table(given("fake_words").filter("word_kind = 'first'"))


def test_landing_folder_is_anonymized_per_file(spark, data):
    result = collect_rows(landing.anonymize_landing_folder(spark, data.dir))
    passthrough_columns = ("file_name", "id", "city", "segment")
    actual = (
        select_fields(row, *passthrough_columns)
        | {c: row[c] is not None for c in PERSONAL_COLUMNS}
        for row in result
    )
    expected = (
        {c: row.get(c) for c in passthrough_columns}
        | {c: c in row for c in PERSONAL_COLUMNS}
        for row in data.landed
    )
    assert_same_rows(actual, expected)
    original_counts = Counter(
        (row["file_name"], row["email"]) for row in data.landed if "email" in row
    )
    fake_counts = Counter(row["email"] for row in result if row["email"] is not None)
    assert sorted(fake_counts.values()) == sorted(original_counts.values())


def test_anonymize_folder_preserves_extra_columns(spark, data):
    anonymized_df, source_df = (
        query(spark, data.dir)
        for query in (landing.anonymize_folder, landing.read_folder)
    )
    assert anonymized_df.columns == source_df.columns
    assert_same_rows(
        anonymized_df.drop(*PERSONAL_COLUMNS), source_df.drop(*PERSONAL_COLUMNS)
    )


def test_comparison_joins_all_rows_on_file_name_and_id(spark, data):
    rows_by_key = defaultdict(list)
    for row in collect_rows(landing.anonymize_landing_folder(spark, data.dir)):
        rows_by_key[row["file_name"], row["id"]].append(row)
    expected = (
        select_fields(row, "file_name", "id")
        | {f"original_{column}": row.get(column) for column in PERSONAL_COLUMNS}
        | {
            f"anonymized_{column}": anonymized_row[column]
            for column in PERSONAL_COLUMNS
        }
        for row in data.landed
        if row["id"] is not None
        for anonymized_row in rows_by_key[row["file_name"], row["id"]]
    )
    assert_same_rows(landing.compare_anonymized(spark, data.dir), expected)


def test_comparison_of_skewed_key_is_complete_and_balanced_with_default_config(spark):
    skewed_df = spark.range(10_100).select(
        (col("id") / 10_000).cast("int").alias("id"), col("id").alias("email")
    )
    pairs_df = compare(skewed_df, skewed_df, columns=["email"]).withColumn(
        "task", spark_partition_id()
    )
    product_sum = F.sum(col("original_email") * col("anonymized_email"))
    _, counts, product_sums = zip(
        *pairs_df.groupBy("task").agg(F.count("*"), product_sum).collect()
    )
    assert sum(counts) == 10_000**2 + 100**2
    assert (
        sum(product_sums) == sum(range(10_000)) ** 2 + sum(range(10_000, 10_100)) ** 2
    )
    assert max(counts) < 0.2 * 10_000**2


def test_audit_counts_each_violation_type(frame):
    pairs = [
        ("a", "a"),
        ("a", "x"),
        ("b", "x"),
        ("c", "y"),
        ("c", "y"),
        ("d", None),
        (None, "y"),
    ]
    original_df, copy_df = (
        frame(
            "record_id int, email string, telnr string",
            [(n, pair[side], None) for n, pair in enumerate(pairs)],
        )
        for side in (0, 1)
    )
    report_df = audit_copy(original_df, copy_df, columns=["email", "telnr"])
    assert sorted(report_df.collect()) == [("email", 4, 1, 1, 1), ("telnr", 0, 0, 0, 0)]


def index_source_rows(data, *table_names):
    return {
        (name, next(iter(row.values()))): row
        for name in table_names
        for row in data[name]
    }


def test_linked_tables_map_ids_and_emails_one_to_one(spark, data):
    originals = index_source_rows(
        data, "customer_records", "customer_updates", "privacy_requests"
    )
    result = collect_rows(anonymization.anonymize_linked_tables(spark, data.dir))
    assert sorted((row["source_table"], row["row_id"]) for row in result) == sorted(
        originals
    )
    for column in ("id", "email"):
        pairs = {
            (
                originals[row["source_table"], row["row_id"]][column],
                row[f"fake_{column}"],
            )
            for row in result
        }
        assert len(pairs) == len(dict(pairs)) == len({fake for _, fake in pairs})
        assert dict(pairs)[None] is None
    assert all(row["fake_id"] > 0 for row in result if row["fake_id"] is not None)
    assert all(
        re.fullmatch(FAKE_VALUE_PATTERNS["email"], row["fake_email"])
        for row in result
        if row["fake_email"] is not None
    )


def test_fake_ids_are_unique_and_uncorrelated_with_originals(spark, anonymizer):
    anonymized_df = anonymizer.anonymize(
        spark.range(-10_000, 10_000), {"id": "id"}, keep_originals=True
    )
    distinct_count, correlation = anonymized_df.agg(
        count_distinct("id"), corr("id", "original_id")
    ).first()
    assert distinct_count == 20_000 and abs(correlation) < 0.03


def test_sample_keeps_all_rows_of_sampled_customers(spark, data):
    originals = index_source_rows(data, "customer_records", "customer_updates")
    sampled = {
        key: row
        for key, row in originals.items()
        if row["id"] is not None and sha256(str(row["id"]))[:2] < "1a"
    }
    result = collect_rows(anonymization.sample_subjects_for_testing(spark, data.dir))
    actual = sorted((row["source_table"], row["row_id"], row["id"]) for row in result)
    assert actual == sorted((*key, row["id"]) for key, row in sampled.items())
    assert_consistent_mapping(
        "email",
        (
            (sampled[row["source_table"], row["row_id"]]["email"], row["email"])
            for row in result
        ),
    )


def test_replacement_map_is_complete_and_free_of_collisions(
    spark, data, as_on_a_cluster
):
    result = collect_rows(anonymization.maintain_replacement_maps(spark, data.dir))
    for column in ("email", "tcnumber", "telnr"):
        first_runs = {
            row[column]: run
            for run, table in ((2, "customer_updates"), (1, "customer_records"))
            for row in data[table]
        }
        del first_runs[None]
        entries = index_by(
            "fake", (row for row in result if row["field_name"] == column)
        )
        assert sorted(
            (row["original"], row["first_run"]) for row in entries.values()
        ) == sorted(first_runs.items())
        assert all(re.fullmatch(FAKE_VALUE_PATTERNS[column], fake) for fake in entries)


def test_replacement_map_preserves_existing_entries(given, warehouse):
    table = warehouse.table("replacements")
    initial_rows = collect_rows(
        extend_replacement_map(table, given("customer_records"), 1).read()
    )
    assert_same_rows(
        extend_replacement_map(table, given("customer_records"), 2).read(), initial_rows
    )
    assert_same_rows(
        extend_replacement_map(table, given("customer_updates"), 3)
        .read()
        .filter("first_run = 1"),
        initial_rows,
    )


def test_replacement_map_round_trip(spark, odd, given, warehouse):
    result = collect_rows(anonymization.anonymize_with_replacement_map(spark, odd.dir))
    assert_anonymized(result, odd["customer_updates"], "update_id")

    updates_df = given("customer_updates")
    columns = ["email", "tcnumber", "telnr"]
    replacements_df = extend_replacement_map(
        warehouse.table("replacements"), updates_df, 1
    ).read()
    anonymized_df = apply_replacement_map(updates_df, replacements_df, columns)
    assert_same_rows(
        apply_replacement_map(anonymized_df, replacements_df, columns, reverse=True),
        updates_df,
    )
    with pytest.raises(Exception, match="lacks a value"):
        apply_replacement_map(anonymized_df, replacements_df, columns).collect()


def test_replacement_map_fails_when_fake_values_are_exhausted(frame, given, warehouse):
    last_entry = ("tcnumber", "x", "001-01-0001", 1, fakes.NATIONAL_ID_COUNT)
    exhausted_df = frame(
        "field_name string, original string, fake string, first_run int, serial bigint",
        [last_entry],
    )
    table = warehouse.table("replacements").save(exhausted_df)
    with pytest.raises(Exception, match="no fakes are left for tcnumber"):
        extend_replacement_map(table, given("customer_records"), 2)
    assert table.read().count() == 1
