"""Test the corpus queries against sample and empty tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cloakroom.llm import queries, queries_sql
from cloakroom.llm.license_templates import LICENSE_NAMES
from tests.llm.helpers import to_multiset, read_table_rows

REFERENCE_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}
QUERIES = [
    *REFERENCE_SQL,
    queries.toxicity_scores,
    queries.license_labels,
    queries.piece_encodings,
    queries.source_mix,
    queries.token_counts,
    queries.pages_without_boilerplate,
    queries.archived_pages,
]


@pytest.fixture(scope="module")
def texts(larger_sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(larger_sample.dir, "documents")
    }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_duckdb(spark, larger_sample, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{larger_sample.dir}/{name}.parquet").create_view(name)
        expected = conn.sql(REFERENCE_SQL[query])
        result = query(spark, larger_sample.dir)
        assert (result.columns, to_multiset(result)) == (
            expected.columns,
            Counter(expected.fetchall()),
        )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_toxicity_predictions_on_held_out_documents(spark, larger_sample):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(larger_sample.dir, "labels")
    }
    rows = queries.toxicity_scores(spark, larger_sample.dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 3 * (confusion[1, 0] + confusion[0, 1])
        and confusion[1, 1] >= 5
    )


def test_license_names_are_detected_at_correct_word_offsets(
    spark, larger_sample, texts
):
    rows = queries.license_labels(spark, larger_sample.dir).collect()
    assert len(rows) == len(texts) and {"mit", "cc-by-nc"} <= {
        row.labels for row in rows
    }
    for row in rows:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", texts[row.doc_id].encode().lower())
        matches = [
            (start, label)
            for name, label in LICENSE_NAMES.items()
            for start in range(len(words) if b"license" in words else 0)
            if words[start : start + len(name.split())] == name.encode().split()
        ]
        starts = [start for start, _ in matches]
        base_labels = {label for _, label in matches}
        offset_bounds = (min(starts, default=None), max(starts, default=None))
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(base_labels)),
        )
        assert base_labels <= set(row.labels.split(","))
        assert (
            bool(row.labels)
            == (row.score > 0)
            == bool({b"license", b"licensed", b"reserved"} & set(words))
        )


def test_piece_ids_match_sentencepiece(spark, larger_sample, texts, tokenizer_dir):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    rows = queries.piece_encodings(spark, larger_sample.dir).collect()
    assert {row.doc_id: row.piece_ids for row in rows} == {
        id: processor.encode(text) for id, text in texts.items()
    }
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)


def test_token_counts_match_reference_tokenizer(
    spark, larger_sample, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    counts = {
        id: len(tokenizer.encode(text, add_special_tokens=False))
        for id, text in texts.items()
    }
    expected = Counter(
        (id, len(texts[id].encode()), count, count > 2048)
        for id, count in counts.items()
    )
    assert to_multiset(queries.token_counts(spark, larger_sample.dir)) == expected


def test_source_mix_approximates_targets_for_small_sources(spark, larger_sample):
    sources = {
        row["doc_id"]: row["source"]
        for row in read_table_rows(larger_sample.dir, "documents")
    }
    rows = queries.source_mix(spark, larger_sample.dir).collect()
    sampled_sizes = defaultdict(int)
    for row in rows:
        sampled_sizes[sources[row.doc_id]] += row.taken
    targets = {sources[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_removes_frequent_lines_per_host(spark, larger_sample):
    rows = queries.pages_without_boilerplate(spark, larger_sample.dir).collect()
    assert len(rows) == len(read_table_rows(larger_sample.dir, "pages"))
    assert any(row.lines_dropped for row in rows) and all(
        row.text and "<" not in row.text for row in rows
    )
    page_counts = Counter(row.host for row in rows)
    line_counts = Counter(
        (row.host, line) for row in rows for line in set(row.text.split("\n"))
    )
    assert all(
        count < 3 or count / page_counts[host] <= 0.05
        for (host, _), count in line_counts.items()
    )


def test_archived_pages_have_correct_payload_digests(spark, larger_sample):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_table_rows(larger_sample.dir, "pages")
    }
    digests = {
        id: base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for id, payload in payloads.items()
    }
    expected = Counter(
        (id, len(payload), digests[id], "response", None)
        for id, payload in payloads.items()
    )
    assert to_multiset(queries.archived_pages(spark, larger_sample.dir)) == expected
