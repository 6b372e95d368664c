import random
import struct
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cloakroom.llm.piece_lattice import PieceModel, boundary_states
from cloakroom.llm.pieces import decode, encode
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.helpers import to_multiset, random_words

FRAGMENTS = [
    "the",
    "tion",
    "inter",
    "national",
    " ",
    "    ",
    "\n",
    "\r\n",
    "aa",
    "<s>",
    *"a=-é語🙂\0",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS) | st.text(max_size=3), st.integers(1, 40)),
    max_size=12,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> PieceModel:
    return PieceModel.from_file(tokenizer_dir / "piece_bpe_32k.model")


def encode_in_chunks(model: PieceModel, text: str, chunk_chars: int) -> list[int]:
    chunks = model.split(text, chunk_chars)
    states = boundary_states([model.transfer_matrix(chunk) for chunk in chunks])
    return [
        int(id)
        for chunk, state_pair in zip(chunks, pairwise(states))
        for id in model.backtrace(chunk, *state_pair)
    ]


def make_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a synthetic unigram model from ``<unk>`` and the given pieces, without byte fallback."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return PieceModel(
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(text, score, 1) for text, score in scores.items())
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(FRAGMENT_RUNS, st.integers(64, 100))
def test_chunked_encoding_matches_full_text_encoding(model, runs, chunk_chars):
    text = "".join(fragment * count for fragment, count in runs)
    assert encode_in_chunks(model, text, chunk_chars) == model.processor.encode(text)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "tion"])
def test_chunked_encoding_without_safe_split_points(model, unit):
    text = "x" + unit * 700
    assert encode_in_chunks(model, text, 101) == model.processor.encode(text)


@pytest.mark.parametrize("unit", ["a", " ", "="])
def test_exit_state_depends_on_entry_state_for_repeated_characters(model, unit):
    entry_states, exit_states = map(
        set, zip(*model.transfer_matrix(model.split(unit * 700, 101)[2]))
    )
    assert len(entry_states) > 1 and len(exit_states) > 1


def test_unigram_segmentation_is_optimal():
    rng = random.Random(1)
    pieces = {
        "▁",
        "a",
        "b",
        "c",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)),
    }
    model = make_unigram_model(
        {piece: -rng.randint(64, 640) / 64 for piece in sorted(pieces)}
    )
    for _ in range(40):
        text = "".join(
            rng.choices(["a", "b", "c", " ", "??????"], [30, 30, 30, 1, 1], k=300)
        )
        actual = encode_in_chunks(model, text, 23)
        expected = model.processor.encode(text)
        assert sum(map(model.processor.get_score, actual)) == sum(
            map(model.processor.get_score, expected)
        )
        assert model.processor.decode(actual) == model.processor.decode(expected)


def test_documents_of_every_size_round_trip(spark, documents, model, as_on_a_cluster):
    long_text = " ".join(random_words(random.Random(2), 40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " two  spaces "),
        (None, "語🙂\n" * 900),
        (5, long_text),
        (5, long_text),
        (5, "a" * 5000),
    ]
    encoded_df = encode(
        documents(rows).withColumn("piece_ids", lit("old")), model, chunk_chars=1000
    )
    assert encoded_df.columns == [
        "doc_id",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "piece_ids",
    ]
    decoded_rows = encoded_df.withColumn(
        "text", decode(spark, col("piece_ids"), model)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in decoded_rows) == Counter(rows)
    for row in decoded_rows:
        assert row.piece_ids == (
            None if row.text is None else model.processor.encode(row.text)
        )
        assert list(row[2:-2]) == CONFLICTING_COLUMN_NAMES
    assert to_multiset(
        encode(documents(rows), model, chunk_chars=1000, read_back=True),
        "doc_id",
        "text",
    ) == Counter(rows)


def test_out_of_vocabulary_ids_decode_to_null(spark, frame, model):
    ids_df = frame(
        "ids array<int>",
        [([],), ([1, 272, 2],), (None,), ([272, None],), ([-1],), ([32000],)],
    )
    assert [
        row[0] for row in ids_df.select(decode(spark, col("ids"), model)).collect()
    ] == ["", "the", *[None] * 4]
