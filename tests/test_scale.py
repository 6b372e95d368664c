"""Cluster execution requirements: skew handling, column pruning, no Python workers and no secrets in query plans."""

import datetime
import hmac
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from cloakroom.functions.secret import Secret
from cloakroom.operators.encryption import decrypt_table, encrypt_table
from cloakroom.operators.keys import wrap_keys
from cloakroom.operators.linkage import shared_identifier_groups
from cloakroom.operators.pseudonyms import build_pseudonym_history, pseudonymize
from cloakroom.operators.skew import skew_join, with_running_total
from cloakroom.operators.token_reports import count_email_domains, with_token_status
from cloakroom.queries import pseudonyms, pseudonyms_sql, tables
from cloakroom.sources.scratch import ScratchDir
from tests.helpers import assert_same_rows, get_final_plan, collect_rows, sha256


@pytest.fixture(params=[True, False], ids=["coalescing", "not_coalescing"])
def sensitive_to_skew(request, configure, as_on_a_cluster):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": request.param,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(spark, sensitive_to_skew, how):
    join_key = when(col("id") % 3 == 0, 1001).otherwise(col("id")).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(join_key, xxhash64("id").alias("load"))
    key_counts = df.groupBy("key").count().filter("key % 2 = 1")

    def aggregate(joined):
        return joined.groupBy("key").agg(*(F.max(name) for name in joined.columns[1:]))

    baseline = aggregate(df.join(key_counts, "key", how))
    optimized = aggregate(skew_join(df, key_counts, "key", how))
    assert "skew=true" not in get_final_plan(baseline)
    assert "skew=true" in get_final_plan(optimized)
    assert_same_rows(optimized, baseline)


def test_skew_join_matches_keys_of_different_types_and_case(frame):
    left = frame("x string, ID int", [("a", 1), ("b", None)])
    right = frame("id bigint, y string", [(1, "c")])
    assert collect_rows(skew_join(left, right, "id")) == [{"x": "a", "ID": 1, "y": "c"}]


def test_running_total_across_partitions(spark, frame, as_on_a_cluster):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", str(n)]), n, rng.randint(0, 9))
        for n in range(400)
    ]
    df = frame("team string, n int, weight int", rows)
    result = with_running_total(
        df, "before", col("weight"), ["team"], ["n"], ScratchDir(spark, "test")
    )
    assert set(result.collect()) == {
        (*row, sum(w for team, _, w in rows[: row[1]] if team == row[0]))
        for row in rows
    }


def test_pseudonym_history_merges_runs_across_partitions(
    spark, frame, odd, as_on_a_cluster
):
    assert_same_rows(
        pseudonyms.pseudonym_history(spark, odd.dir),
        odd.sql(pseudonyms_sql.PSEUDONYM_HISTORY)[1],
    )

    runs = [("a", 250), (None, 150), ("b", 1), ("a", 99), ("b", 100), (None, 200)]
    emails = [email for email, length in runs for _ in range(length)]
    timestamps = [
        datetime.datetime(2025, 1, 1) + datetime.timedelta(minutes=n)
        for n in range(len(emails))
    ] + [None]
    updates = [
        {
            "update_id": n,
            "id": 1,
            "change_type": "upsert",
            "email": email,
            "changed_at": timestamps[n],
        }
        for n, email in enumerate(emails)
    ]
    boundaries = [
        timestamps[n]
        for n in itertools.accumulate((length for _, length in runs), initial=0)
    ]
    expected = [
        (1, n + 1, sha256(email), boundaries[n], boundaries[n + 1])
        for n, (email, _) in enumerate(runs)
    ]
    assert (
        sorted(build_pseudonym_history(frame("customer_updates", updates)).collect())
        == expected
    )


def test_placeholder_identifier_groups_are_limited_before_shuffle(
    given, as_on_a_cluster
):
    assert re.search(
        r"WindowGroupLimit .* 21, Partial",
        get_final_plan(shared_identifier_groups(given("customer_records"))),
    )


def test_value_replacement_avoids_shuffles_and_python_workers(given, anonymizer):
    for df in (
        anonymizer.anonymize(given("customer_records")),
        pseudonymize(given("customer_records")),
    ):
        assert not re.search("Exchange|Python", get_final_plan(df))


def test_each_token_is_encrypted_or_decrypted_once_in_the_jvm(given, as_on_a_cluster):
    protected = given("protected_customers")
    keys = given("encryption_keys")
    encrypted = encrypt_table(given("customer_records"), keys, drop_keyless=True)
    decrypted = decrypt_table(protected, keys, strict=False)
    for df in (
        encrypted,
        decrypted,
        with_token_status(protected, keys),
        count_email_domains(protected, keys),
    ):
        plan = get_final_plan(df)
        assert len(re.findall("aes(En|De)crypt", plan)) == 1
        assert not re.search("Python|Broadcast", plan)


def test_scans_prune_unused_columns(spark, given, odd):
    plan = get_final_plan(
        count_email_domains(given("protected_customers"), given("encryption_keys"))
    )
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint,email:string",
        "id:bigint,encryption_key:string",
    }
    assert "TakeOrderedAndProject" in get_final_plan(
        tables.preview_masked_rows(spark, odd.dir)
    )


def test_query_plans_do_not_leak_secrets(given, anonymizer):
    def get_normalized_plans(secret):
        anonymized = type(anonymizer)(anonymizer.words, secret).anonymize(
            given("customer_records")
        )
        dfs = (
            anonymized,
            pseudonymize(given("customer_records"), secret=secret),
            wrap_keys(given("encryption_keys"), secret),
        )
        id_or_timestamp_pattern = r"#\d+|\b[xy]_\d+|0x80[0-9A-F]{16}\b"
        return [
            re.sub(
                id_or_timestamp_pattern,
                "",
                f"{df._jdf.queryExecution()}{get_final_plan(df)}",
            )
            for df in dfs
        ]

    assert get_normalized_plans(Secret.random()) == get_normalized_plans(
        Secret.random()
    )
    assert "made up" not in repr(Secret("made up"))


@pytest.mark.parametrize("length", [1, 64, 65])
def test_keyed_pseudonyms_are_standard_hmacs(frame, length):
    # Dummy secret used only in this test.
    secret = b"k" * length
    df = pseudonymize(
        frame("email string", [("Çağrı",), ("",), (None,)]), secret=Secret(secret)
    )
    expected = [
        hmac.digest(secret, text.encode(), "sha256").hex() for text in ("Çağrı", "")
    ]
    assert [row[1] for row in df.collect()] == [*expected, None]
