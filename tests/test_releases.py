"""Check k-anonymous ranges, noisy counts, sketches and the address filter against exact counts."""

import datetime
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, count_if, lit, when

from cloakroom.operators import address_filter, sketches
from cloakroom.operators.partitioning import k_anonymous_ranges
from cloakroom.operators.release import BIRTH_DECADES, SEGMENTS, compute_noisy_counts
from cloakroom.queries import requests, risk
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import PERSONAL_COLUMNS
from tests.helpers import index_by, normalize, latest_by_id, collect_rows, sha256


def compute_partition_ranges(points, path=""):
    for axis in (len(path) % 2, 1 - len(path) % 2):
        median = statistics.median_low(point[axis] for point in points)
        left = [p for p in points if p[axis] <= median]
        right = [p for p in points if p[axis] > median]
        if min(len(left), len(right)) >= 5:
            return compute_partition_ranges(
                left, path + "L"
            ) + compute_partition_ranges(right, path + "R")
    dates, balances = zip(*points)
    return (
        [(path, len(points), min(dates), max(dates), min(balances), max(balances))]
        if len(points) >= 5
        else []
    )


def test_single_task_and_distributed_ranges_match_reference(spark, data):
    points = [
        (row["birth_date"], row["balance"])
        for row in latest_by_id(data["customer_records"]).values()
    ]
    expected = compute_partition_ranges(
        [point for point in points if None not in point]
    )
    assert sorted(risk.partition_k_anonymous(spark, data.dir).collect()) == expected
    records = Dataset(spark, data.dir).read("customer_records")
    assert sorted(k_anonymous_ranges(records, task_customers=15).collect()) == expected


@pytest.mark.parametrize(
    "balances", [[1] * 4, [-3] * 7 + [0] * 60 + list(range(1, 15))]
)
def test_ranges_handle_undersized_and_unsplittable_groups(frame, balances):
    points = [(datetime.date(1950, 1, 1), Decimal(balance)) for balance in balances]
    rows = [
        {"record_id": n, "id": n, "birth_date": dob, "balance": amount}
        for n, (dob, amount) in enumerate(points)
    ]
    assert sorted(
        k_anonymous_ranges(frame("customer_records", rows), task_customers=20).collect()
    ) == compute_partition_ranges(points)


def test_noisy_counts_cover_every_cell_and_approximate_exact_counts(spark, data):
    customers = [
        row
        for row in latest_by_id(data["customer_records"]).values()
        if row["birth_date"]
    ]
    exact_counts = Counter(
        (row["birth_date"].year // 10 * 10, row["segment"]) for row in customers
    )
    result = risk.publish_noisy_counts(spark, data.dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (year, segment) for year in BIRTH_DECADES for segment in SEGMENTS
    )
    assert all(0 < abs(row.noisy_count - exact_counts[row[:2]]) < 20 for row in result)


def test_noise_follows_the_laplace_distribution(frame):
    cells = compute_noisy_counts(
        frame("customer_records", []),
        0.5,
        range(200),
        [str(number) for number in range(100)],
    )
    noise = [row.noisy_count for row in cells.collect()]
    assert statistics.mean(noise) == pytest.approx(0, abs=0.12)
    assert statistics.mean(map(abs, noise)) == pytest.approx(2, abs=0.1)
    assert statistics.variance(noise) == pytest.approx(8, abs=0.8)


def test_distinct_estimates(spark, data):
    records = data["customer_records"]
    result = collect_rows(risk.approx_distinct_identifiers(spark, data.dir))
    assert len(result) == 5 * (len({row["source_system"] for row in records}) + 1)
    for row in result:
        group = (
            record
            for record in records
            if row["is_total"] or record["source_system"] == row["source_system"]
        )
        values = [
            record[row["field_name"]]
            for record in group
            if record[row["field_name"]] is not None
        ]
        assert row["filled_rows"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )


def test_frequent_values(spark, data):
    result = collect_rows(risk.approx_frequent_identifiers(spark, data.dir))
    for name in PERSONAL_COLUMNS:
        counts = Counter(
            sha256(row[name])
            for row in data["customer_records"]
            if row[name] is not None
        )
        estimates = index_by(
            "value_hash", (row for row in result if row["field_name"] == name)
        )
        error_bound = 0.0025 * counts.total()
        assert {
            value for value, count in counts.items() if count >= 2 * error_bound
        } <= set(estimates)
        for value, row in estimates.items():
            assert (
                counts[value] >= error_bound >= abs(row["row_estimate"] - counts[value])
            )


def test_sketches_are_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 200 == 0, "")
        .when(row_id % 401 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(0, 400_000, 1, 7).select(
        value.alias("email"), lit("web").alias("source_system")
    )
    ((_, value_hash, estimate),) = sketches.estimate_frequent_values(
        df, ["email"]
    ).collect()
    assert value_hash == sha256("") and estimate == pytest.approx(2_000, abs=1_000)
    for row in sketches.estimate_distinct_counts(df, ["email"]).collect():
        assert row.distinct_estimate == pytest.approx(df.distinct().count(), rel=0.05)


def test_filter_blocks_every_erased_address(spark, data):
    erased = {
        normalize(row["email"])
        for row in data["privacy_requests"]
        if row["request_type"] == "erase"
    } - {None, ""}
    result = index_by("record_id", requests.erased_address_filter(spark, data.dir))
    email_flags = {
        (normalize(row["email"]), result[row["record_id"]]["blocked"])
        for row in data["customer_records"]
    }
    blocked = {address for address, is_blocked in email_flags if is_blocked}
    assert len(email_flags) == len(dict(email_flags)) and not blocked & {None, ""}
    assert blocked >= erased & set(dict(email_flags)) and len(blocked - erased) <= 2


@pytest.mark.parametrize("count", [1, 50_000])
def test_filter_is_compact_with_low_false_positive_rate(spark, tmp_path, count):
    df = spark.range(100_000).select(
        "id", concat("id", lit("@mail.test")).alias("email")
    )
    folder = tmp_path / "filter"
    erased = df.filter(col("id") < count).select(col("email").alias("address"))
    address_filter.write_filter(address_filter.build_filter(erased), str(folder))
    assert sum(path.stat().st_size for path in folder.iterdir()) <= 4 * count + 1_024
    blocked = address_filter.flag_blocked_emails(
        df, address_filter.read_filter(spark, str(folder))
    ).filter("blocked")
    true_positives, false_positives = blocked.agg(
        count_if(col("id") < count), count_if(col("id") >= count)
    ).first()
    assert true_positives == count and false_positives <= 0.003 * (100_000 - count)
