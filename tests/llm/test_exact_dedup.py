from collections import Counter

import pyarrow.parquet as pq

from cloakroom.llm.exact_dedup import DigestIndex, text_digests
from tests.llm.helpers import to_multiset, get_final_plan, collect_passthrough_docs


def test_deduplicates_across_incremental_loads(spark, documents, tmp_path):
    long_text = "long " * 500_000
    first_load = [
        (1, "Text"),
        (2, "TEXT"),
        (3, None),
        (4, ""),
        (5, "É"),
        (6, "é"),
        (7, long_text),
        (7, long_text),
        (None, "text"),
    ]
    second_load = [
        (8, "text"),
        (9, "text "),
        (10, long_text + "!"),
        (11, None),
        (12, "new"),
        (13, "NEW"),
    ]
    expected = Counter(
        [(2, "TEXT"), (4, ""), (5, "É"), (6, "é"), (7, long_text), (None, "text")]
    )
    index_dir = str(tmp_path / "it's an index")
    assert (
        collect_passthrough_docs(
            DigestIndex(spark, index_dir, buckets=3).deduplicate(documents(first_load))
        )
        == expected
    )

    index = DigestIndex(spark.newSession(), index_dir)
    for _ in range(2):
        assert collect_passthrough_docs(
            index.deduplicate(documents(second_load))
        ) == Counter(second_load[i] for i in (1, 2, 5))
    assert index.buckets == 3
    assert to_multiset(index.entries(), "keep_id") == Counter(
        (id,) for id in (2, 4, 5, 6, 7, 9, 10, 13)
    )


def test_sort_merge_join_does_not_shuffle_index(spark, documents, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    index.add(text_digests(documents((i, str(i)) for i in range(500))))
    unmatched_df = index.unknown(
        text_digests(documents((i, str(i % 600)) for i in range(400, 1000)))
    )
    assert unmatched_df.count() == 100
    plan = get_final_plan(unmatched_df)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert len(digests_per_file) == 5 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_retry_completes_partial_load(spark, documents, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    digests_df = text_digests(documents((i, str(i % 50)) for i in range(100)))
    index.add(digests_df.filter("digest < X'80'"))
    index.add(digests_df)
    expected = Counter((i, 50 + i % 50, 2) for i in range(100))
    assert (
        to_multiset(index.resolve(digests_df), "id", "keep_id", "group_size")
        == expected
    )


def test_compaction_preserves_entries_and_writes_one_file_per_bucket(
    spark, documents, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start_id in (0, 50):
        index.add(
            text_digests(
                documents((i, str(i)) for i in range(start_id, start_id + 100))
            )
        )
    for _ in range(2):
        compacted = index.compact_into(str(tmp_path / "new"), buckets=3)
    assert (
        to_multiset(compacted.entries()) == to_multiset(index.entries())
        and compacted.entries().count() == 150
    )
    assert (
        len(
            [
                path
                for path in tmp_path.glob("new/*/part-*.parquet")
                if pq.read_metadata(path).num_rows
            ]
        )
        == 3
    )
    assert collect_passthrough_docs(
        compacted.deduplicate(documents([(200, "7"), (201, "new")]))
    ) == Counter([(201, "new")])
