"""Tests for streaming jobs, including checkpoint recovery after a mid-batch failure."""

import datetime
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from cloakroom.operators.encryption import decrypt_table
from cloakroom.operators.skew import make_key_filter
from cloakroom.queries import streams_sql
from cloakroom.streaming import erasure, held_updates, landing, runner, updates
from cloakroom.streaming.runner import StreamOptions, replay_as_stream
from tests.helpers import assert_same_rows, index_by, get_final_plan, write_files
from tests.odd_tables import LANDING_FILES
from tests.stops import Stopped, stopping


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def feed(given, tmp_path):
    return lambda name: replay_as_stream(given(name), str(tmp_path / name), batches=3)


@pytest.fixture
def keys(given, warehouse):
    return warehouse.table("keys").save(given("encryption_keys"))


@pytest.fixture(params=["during a write", "before the commit"])
def run_with_a_stop(request):
    """Run a job, inject a failure mid-write or between a batch's last write and its commit, then restart it."""

    def start_with_failure(stream, store_batch, options):
        def store_then_fail(batch_df, batch_id):
            store_batch(batch_df, batch_id)
            if batch_id == 1:
                raise Stopped

        return runner.start(stream, store_then_fail, options)

    def fail_and_restart(start_query, fail_after_writes):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            if request.param == "before the commit":
                for module in (erasure, landing, updates):
                    patch.setattr(module, "start", start_with_failure)
                fail_after_writes = -1
            with stopping(after=fail_after_writes):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def test_files_are_protected_exactly_once(
    odd, keys, warehouse, options, tmp_path, run_with_a_stop
):
    folder = write_files(tmp_path / "in", LANDING_FILES)
    customers = warehouse.table("out")
    quarantine = warehouse.table("aside")
    run_with_a_stop(
        lambda: landing.protect_arriving_files(
            folder, customers, keys, quarantine, options, files_per_batch=5
        ),
        7,
    )
    decrypted_df = decrypt_table(
        customers.read().select("file_name", "id", "email"), keys.read()
    )
    expected = [
        {"file_name": row["file_name"], "id": row["id"], "email": row.get("email")}
        for row in odd.landed
    ]
    assert_same_rows(
        decrypted_df.union(quarantine.read().select(decrypted_df.columns)), expected
    )
    assert (
        dict(keys.read().select("id", "encryption_key").collect()).items()
        >= odd.usable_keys.items()
    )


def test_encrypts_updates_exactly_once_and_retries_quarantined(
    odd, feed, keys, warehouse, options, run_with_a_stop
):
    stream = feed("customer_updates")
    output = warehouse.table("out")
    quarantine = warehouse.table("held")
    run_with_a_stop(
        lambda: updates.encrypt_updates(stream, keys, output, quarantine, options), 3
    )
    stored = index_by("update_id", output.read())
    quarantined = index_by("update_id", quarantine.read())
    changes = {row["update_id"]: row for row in odd["customer_updates"]}
    assert set(stored) == set(changes) and quarantined == {
        n: changes[n] for n, row in stored.items() if row["held"]
    }
    assert all(
        odd.open(row) == changes[n]["email"]
        for n, row in stored.items()
        if not row["held"]
    )

    held_updates.retry_quarantined(keys, output, quarantine)
    delivered = index_by(
        "update_id", decrypt_table(output.read().filter("NOT held"), keys.read())
    )
    assert all(row["email"] == changes[n]["email"] for n, row in delivered.items())
    assert set(index_by("update_id", quarantine.read())) == set(changes) - set(
        delivered
    )
    assert all(changes[n]["id"] is None for n in set(changes) - set(delivered))


def test_anonymization_is_consistent_after_restart(
    given, feed, anonymizer, warehouse, options, run_with_a_stop
):
    stream = feed("customer_updates")
    output = warehouse.table("out")
    run_with_a_stop(
        lambda: updates.anonymize_updates(stream, anonymizer, output, options), 1
    )
    assert_same_rows(
        output.read(), anonymizer.anonymize(given("customer_updates").distinct())
    )


def test_current_customers_match_reference_sql(
    odd, feed, warehouse, options, run_with_a_stop
):
    stream = feed("customer_updates")
    states = warehouse.table("states")
    run_with_a_stop(lambda: updates.upsert_customer_states(stream, states, options), 1)
    assert_same_rows(
        updates.get_current_customers(states.read()),
        odd.sql(streams_sql.CURRENT_CUSTOMERS)[1],
    )


def test_daily_key_gaps_are_not_double_counted(
    odd, feed, keys, warehouse, options, run_with_a_stop
):
    stream = feed("customer_updates")
    daily_counts = warehouse.table("daily")
    run_with_a_stop(
        lambda: updates.monitor_key_gaps(stream, keys, daily_counts, options), 3
    )
    assert_same_rows(
        daily_counts.read().drop("last_batch"), odd.sql(streams_sql.DAILY_KEY_GAPS)[1]
    )


def test_erasure_does_not_restore_keys_or_double_count(
    odd, given, feed, keys, warehouse, options, run_with_a_stop
):
    stream = feed("privacy_requests")
    log = warehouse.table("log")
    run_with_a_stop(
        lambda: erasure.erase_on_request(
            stream, keys, given("protected_customers"), log, options
        ),
        3,
    )
    expected = index_by("id", odd.sql(streams_sql.ERASURE_LOG)[1])
    assert index_by("id", erasure.erasure_log(log.read())) == expected
    assert_same_rows(
        keys.read(),
        (row for row in odd["encryption_keys"] if row["id"] not in expected),
    )


def test_small_erasure_batch_touches_few_files_in_large_key_table(
    spark, frame, warehouse, options, tmp_path
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "tables" / "keys").glob("*.parquet")
        }

    keys_df = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 AS id", "'made up for the test' AS encryption_key"
    )
    keys = warehouse.table("keys").save(keys_df).sort_by("id", file_rows=500)
    requests_df = frame(
        "privacy_requests",
        [(n, subject, None, "erase") for n, subject in enumerate((5, 6, 15_000))],
    )
    lookup_df = make_key_filter(requests_df, "id")(keys.read())
    assert len(lookup_df.collect()) == 3
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1_000

    mtimes_before = get_file_mtimes()
    stream = replay_as_stream(requests_df, str(tmp_path / "feed"), batches=1)
    erasure.erase_on_request(
        stream, keys, keys_df, warehouse.table("log"), options
    ).awaitTermination()
    assert (
        len(mtimes_before) >= 40
        and len(get_file_mtimes().items() - mtimes_before.items()) == 2
    )
    assert keys.read().count() == 19_997


def test_alerts_are_emitted_exactly_once(
    odd, feed, warehouse, options, run_with_a_stop
):
    changes = feed("customer_updates")
    requests = feed("privacy_requests")
    alerts = warehouse.table("alerts")
    run_with_a_stop(
        lambda: erasure.alert_on_updates_after_erasure(
            changes, requests, alerts, options
        ),
        1,
    )
    assert_same_rows(alerts.read(), odd.sql(streams_sql.UPDATES_AFTER_ERASURE)[1])


def test_stateful_stream_batches_use_adaptive_query_execution(feed, options):
    plans = []
    stream = runner.deduplicate_stream(
        feed("customer_updates"), "update_id", "changed_at", options
    )
    query = runner.start(
        stream,
        lambda df, _: plans.append(get_final_plan(df.groupBy("id").count())),
        options,
    )
    query.awaitTermination()
    assert len(plans) == 3 and all(
        plan.startswith("AdaptiveSparkPlan") for plan in plans
    )


def test_watermark_evicts_expired_state(
    spark, odd, given, frame, warehouse, options, tmp_path, caplog
):
    def append_to_stream(name, df):
        df.write.mode("append").parquet(str(tmp_path / name))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / name))

    def run_and_count_state_rows(changes_df, requests_df):
        streams = append_to_stream("changes", changes_df), append_to_stream(
            "requests", requests_df
        )
        query = erasure.alert_on_updates_after_erasure(
            *streams, alerts, replace(options, max_delay="90 days")
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    alerts = warehouse.table("alerts")
    later_event_time = datetime.datetime(2026, 1, 1)
    state_rows_before = run_and_count_state_rows(
        given("customer_updates"), given("privacy_requests")
    )
    change = {
        "update_id": 900,
        "id": 900,
        "change_type": "upsert",
        "changed_at": later_event_time,
    }
    state_rows_after = run_and_count_state_rows(
        frame("customer_updates", [change]),
        frame("privacy_requests", [(901, 901, None, "erase", later_event_time)]),
    )
    assert state_rows_after < state_rows_before / 10
    assert_same_rows(alerts.read(), odd.sql(streams_sql.UPDATES_AFTER_ERASURE)[1])

    run_and_count_state_rows(
        given("customer_updates"), given("privacy_requests").limit(0)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert "late rows" in caplog.text
