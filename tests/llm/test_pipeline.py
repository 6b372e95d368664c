import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from cloakroom.errors import CloakroomError
from cloakroom.llm.corpus import TABLE_SCHEMAS, read_table
from cloakroom.sources.scratch import ScratchDir
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.helpers import read_table_rows

EDGE_CASE_ROWS = [
    (-1, None, None, None, None),
    (-2, "", "en", "src1", 0),
    (None, "a row without an id", "en", None, 19),
    *[(-4, "a very long text that comes twice " * 9000, "en", "src2", 306_000)] * 2,
]


def test_each_stage_transforms_previous_stage_output(spark, frame, larger_sample):
    docs = read_table(spark, larger_sample.dir, "documents").union(
        frame(TABLE_SCHEMAS["documents"], EDGE_CASE_ROWS)
    )
    stage_dfs = [
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            ScratchDir(spark, "test").keep(
                stage(spark, stage_dfs[-1], larger_sample.dir)
            )
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, cleaned, deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    outcomes = Counter(
        (row["toxic"], row["doc_id"] in count_ids(non_toxic))
        for row in read_table_rows(larger_sample.dir, "labels")
    )
    assert (
        outcomes[1, False] > 8 * outcomes[1, True]
        and outcomes[0, True] > 100 * outcomes[0, False]
    )
    assert (
        Counter(row[0] for row in EDGE_CASE_ROWS)
        <= count_ids(non_toxic)
        < count_ids(raw)
    )

    assert count_ids(cleaned) == count_ids(non_toxic) and all(
        row.n_chars == len(row.text) for row in cleaned if row.text
    )
    assert sum(row.n_chars or 0 for row in cleaned) < sum(
        row.n_chars or 0 for row in non_toxic
    )

    assert (
        count_ids(deduped) < count_ids(cleaned)
        and max(Counter(row.text for row in deduped if row.text).values()) == 1
    )
    assert set(count_ids(mixed)) < set(count_ids(deduped)) and set(
        count_ids(mixed).values()
    ) == {1, 2, 3}
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.round_trip for row in encoded
    )


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == ["doc_id", "piece_ids", "n_pieces", "round_trip"]
        and result.count() == 0
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample, empty_corpus, tmp_path, monkeypatch
):
    def keep_english(spark, docs, data_dir):
        calls.append("english")
        return docs.filter("lang = 'en'")

    def fail_once(spark, docs, data_dir):
        calls.append("fragile")
        return (
            docs.withColumn("text", raise_error("stopped").cast("string"))
            if len(calls) == 2
            else docs
        )

    calls, output_dir = [], tmp_path / "results [1]"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("english", keep_english), ("fragile", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_into(spark, sample.dir, str(output_dir))
    num_english = sum(
        row["lang"] == "en" for row in read_table_rows(sample.dir, "documents")
    )
    for _ in range(2):
        assert (
            corpus_pipeline.run_into(spark, sample.dir, str(output_dir)).count()
            == num_english
            > 0
        )
    assert calls == ["english", "fragile", "fragile"]
    completed = json.loads((output_dir / "stages.json").read_text())["stages"]
    assert {name: stage["rows"] for name, stage in completed.items()} == {
        "english": num_english,
        "fragile": num_english,
    }
    with pytest.raises(CloakroomError, match="holds the results for"):
        corpus_pipeline.run_into(spark, empty_corpus, str(output_dir))
