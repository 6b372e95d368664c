"""Test model accuracy on held-out rows and check that those rows never leak into training."""

import itertools
import logging
from collections import Counter

import pytest

from cloakroom.learning import synthesis
from cloakroom.learning.attribute_inference import infer_segments
from cloakroom.queries import learning
from cloakroom.schema import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, index_by, latest_by_id, collect_rows
from tests.odd_tables import write_tables


@pytest.fixture
def altered(larger_sample, tmp_path):
    """Provide a function that writes the larger sample with one table's rows modified and returns its directory."""

    def write_dataset(table_name, get_overrides):
        tables = {table: larger_sample[table] for table in TABLE_SCHEMAS}
        write_tables(
            tables
            | {table_name: [row | get_overrides(row) for row in tables[table_name]]},
            tmp_path,
        )
        return str(tmp_path)

    return write_dataset


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def test_value_kind_model_is_accurate_without_label_leakage(
    spark, larger_sample, altered, caplog
):
    caplog.set_level(logging.INFO, "cloakroom")
    result = index_by("value_id", learning.learn_value_kinds(spark, larger_sample.dir))
    cells = [row | result[row["value_id"]] for row in larger_sample["reviewed_values"]]
    assert all(row["held_out"] == (row["value_id"] % 5 == 0) for row in cells)
    accuracy = fraction_true(
        row["predicted_kind"] == row["value_kind"]
        for row in cells
        if row["held_out"] and row["value_kind"]
    )
    assert accuracy >= 0.95 and str(accuracy) in caplog.text
    assert {row["predicted_kind"] for row in cells if not row["cell_text"]} == {"other"}

    relabelled_dir = altered(
        "reviewed_values",
        lambda row: {"value_kind": "phone"} if row["value_id"] % 5 == 0 else {},
    )
    assert (
        index_by("value_id", learning.learn_value_kinds(spark, relabelled_dir))
        == result
    )


def test_columns_are_classified_by_values_only(spark, larger_sample):
    kinds = {
        "name_": "name",
        "email": "email",
        "tcnumber": "national_id",
        "telnr": "phone",
        "balance": "other",
    }
    kinds |= {
        "holder": "name",
        "contact": "email",
        "ref_no": "national_id",
        "gsm": "phone",
        "city": "other",
    }
    for row in collect_rows(
        learning.classify_landing_columns(spark, larger_sample.dir)
    ):
        name = row["column_name"].lower()
        file_records = (
            record
            for record in larger_sample.landed
            if record["file_name"] == row["file_name"]
        )
        assert name == "id" or row["filled_values"] == sum(
            record[name] is not None for record in file_records
        )
        if name in kinds and not 0 < row["filled_values"] < 20:
            assert row["predicted_kind"] == (
                kinds[name] if row["filled_values"] else "other"
            )


def test_same_person_model_is_accurate_and_symmetric_without_label_leakage(
    spark, larger_sample, altered
):
    result = index_by("pair_id", learning.learn_same_person(spark, larger_sample.dir))
    record_ids = {row["record_id"] for row in larger_sample["customer_records"]}
    pairs = [
        row
        for row in larger_sample["reviewed_pairs"]
        if {row["left_record_id"], row["right_record_id"]} <= record_ids
    ]
    assert set(result) == {row["pair_id"] for row in pairs}
    assert all(
        0 <= row["score"] <= 1 and row["predicted_same"] == (row["score"] >= 0.5)
        for row in result.values()
    )
    held_out = (
        row
        for row in pairs
        if row["pair_id"] % 5 == 0 and row["same_person"] is not None
    )
    assert (
        fraction_true(
            result[row["pair_id"]]["predicted_same"] == row["same_person"]
            for row in held_out
        )
        >= 0.95
    )

    def swap_and_relabel(row):
        swapped = {
            "left_record_id": row["right_record_id"],
            "right_record_id": row["left_record_id"],
        }
        return swapped | ({"same_person": True} if row["pair_id"] % 5 == 0 else {})

    assert (
        index_by(
            "pair_id",
            learning.learn_same_person(
                spark, altered("reviewed_pairs", swap_and_relabel)
            ),
        )
        == result
    )


@pytest.mark.parametrize("label", [None, True, False])
def test_same_person_model_scores_with_single_class_or_no_labels(spark, altered, label):
    result = collect_rows(
        learning.learn_same_person(
            spark, altered("reviewed_pairs", lambda _: {"same_person": label})
        )
    )
    assert result and all(0 <= row["score"] <= 1 for row in result)


def test_attribute_inference_beats_baseline_without_label_leakage(
    spark, larger_sample, altered
):
    result = index_by(
        "id", learning.learn_attribute_inference(spark, larger_sample.dir)
    )
    customers = latest_by_id(larger_sample["customer_records"])
    assert {n: row["segment"] for n, row in result.items()} == {
        n: row["segment"] for n, row in customers.items()
    }
    labelled = [row for row in result.values() if row["segment"] is not None]
    ((majority_class, _),) = Counter(
        row["segment"] for row in labelled if not row["held_out"]
    ).most_common(1)
    held_out = [row for row in labelled if row["held_out"]]
    baseline = fraction_true(row["segment"] == majority_class for row in held_out)
    assert (
        fraction_true(row["segment"] == row["predicted_segment"] for row in held_out)
        >= baseline + 0.3
    )

    relabelled_dir = altered(
        "customer_records",
        lambda row: {"segment": "leak"} if (row["id"] or 1) % 5 == 0 else {},
    )
    rerun = index_by("id", learning.learn_attribute_inference(spark, relabelled_dir))
    assert all(
        rerun[subject]["predicted_segment"] == row["predicted_segment"]
        for subject, row in result.items()
    )


def test_infer_segments_handles_high_cardinality_labels(frame):
    rows = [
        {
            "record_id": n,
            "id": n,
            "city": f"city {n // 10}",
            "segment": f"segment {n // 10}",
        }
        for n in range(3_000)
    ]
    inference = infer_segments(frame("customer_records", rows))
    assert (
        inference.accuracy == 1
        and inference.predictions.select("predicted_segment").distinct().count() == 300
    )


def test_synthetic_customers_match_real_distribution_without_copying_records(
    spark, larger_sample
):
    real = list(latest_by_id(larger_sample["customer_records"]).values())
    synthetic = collect_rows(learning.synthesize_customers(spark, larger_sample.dir))
    assert sorted(row["synthetic_id"] for row in synthetic) == list(
        range(1, len(real) + 1)
    )

    def extract_features(row):
        has_high_balance = None if row["balance"] is None else row["balance"] > 500
        return (
            row["gender"],
            row["segment"],
            row["birth_date"] and row["birth_date"].year // 10,
            has_high_balance,
        )

    for i, j in itertools.combinations(range(4), 2):
        expected, actual = (
            Counter((f[i], f[j]) for f in map(extract_features, rows))
            for rows in (real, synthetic)
        )
        assert (expected - actual).total() / len(real) <= 0.12

    real_keys = {(row["birth_date"], row["postcode"], row["balance"]) for row in real}
    assert (
        fraction_true(
            all(key := (r["birth_date"], r["postcode"], r["balance"]))
            and key in real_keys
            for r in synthetic
        )
        < 0.005
    )


def test_synthesis_uses_observed_categories_and_is_deterministic_per_seed(
    given, odd, as_on_a_cluster
):
    model = synthesis.fit_model(given("customer_records"))
    synthetic = collect_rows(synthesis.generate_customers(model, count=2_000, seed=1))
    assert len(index_by("synthetic_id", synthetic)) == 2_000
    assert_same_rows(
        synthesis.generate_customers(model, count=2_000, seed=1), synthetic
    )
    for name in ("gender", "postcode", "segment"):
        assert {row[name] for row in synthetic} == {
            row[name] for row in latest_by_id(odd["customer_records"]).values()
        }


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_value_kinds,
        learning.classify_landing_columns,
        learning.learn_same_person,
        learning.learn_attribute_inference,
    ],
)
def test_edge_case_rows_get_non_null_predictions(spark, odd, query):
    predictions = [row[-1] for row in query(spark, odd.dir).collect()]
    assert predictions and None not in predictions
