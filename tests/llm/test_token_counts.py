import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cloakroom.llm.tasks import fingerprints
from cloakroom.llm.token_counts import TokenCounter
from tests.llm.helpers import get_final_plan, random_words

FRAGMENTS = [
    *[
        "word",
        "The",
        "'s",
        "'LL",
        "'",
        ".",
        "...",
        ",",
        "!?",
        "12",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ],
    *["ΟΔΟΣ", "İ"],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "́",
        "é",
        "語",
        "🙂",
        "\0",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counter_and_library(request, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / request.param))
    counter = TokenCounter.from_file(tokenizer_dir / request.param)
    return counter, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer(counter_and_library, texts):
    counter, reference_count = counter_and_library
    assert counter.counts(
        pa.array(["before", *texts], pa.string())[1:]
    ).tolist() == list(map(reference_count, texts))


def test_counts_tokens_without_shuffle(spark, documents, counter_and_library):
    counter, reference_count = counter_and_library
    rng = random.Random(1)
    words = ["the"] * 300 + random_words(rng, 2000)
    texts = [
        None,
        "",
        "x" * 30_000,
        *[" ".join(rng.choices(words, k=count)) for count in (9, 900, 400_000)],
    ]
    docs = documents([*enumerate(texts), (None, texts[3]), (3, texts[3])])
    counter = counter.with_frequent(docs, capacity=64)
    assert list(
        counter.frequent.get(fingerprints(pa.array([" the", " never seen"])))[1]
    ) == [1]
    counts_df = docs.select("text", counter.count(spark, col("text")))
    assert [count for _, count in counts_df.collect()] == [
        reference_count(text) for text in [*texts, *[texts[3]] * 2]
    ]
    assert "Exchange" not in get_final_plan(counts_df)


def test_rejects_tokenizer_without_pre_tokenizer(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text("utf-8"))
    (tmp_path / "whole.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError):
        TokenCounter.from_file(tmp_path / "whole.json")
