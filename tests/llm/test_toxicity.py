import math
import pickle
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cloakroom.llm.string_kernel import Landmarks
from cloakroom.llm.toxicity import DEFAULT_KERNEL, drop_toxic, train_toxicity
from tests.llm.helpers import collect_passthrough_docs, random_words

# All sentences, insults and obfuscated spellings are synthetic test data.
INSULTS = ["idiot", "stupid", "pathetic", "worthless", "disgusting"]
BENIGN_WORDS = [
    *random_words(random.Random(0), 800),
    "studio",
    "idiom",
    "path",
    "worth",
    "discussing",
]


def make_sentence(rng: random.Random, *extra_words: str) -> str:
    words = rng.choices(BENIGN_WORDS, k=rng.randint(4, 20))
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def examples(frame):
    rng = random.Random(1)
    rows = [(make_sentence(rng), 0) for _ in range(1500)] + [
        (make_sentence(rng, word), 1) for word in INSULTS * 60
    ]
    return frame(
        "text string, toxic int",
        [*rows, *rows[:9], (None, 1), ("", 0), ("no label", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(examples.withColumn("draw", lit("x")))


def test_kernel_matches_reference_implementation():
    def weigh_subsequences(word: str) -> Counter:
        word, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(word)), DEFAULT_KERNEL.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - DEFAULT_KERNEL.length
            ) <= DEFAULT_KERNEL.max_gaps:
                weights["".join(word[position] for position in positions)] += (
                    DEFAULT_KERNEL.decay**gaps
                )
        return weights

    def compute_kernel(a: Counter, b: Counter) -> float:
        norms = math.hypot(*a.values()) * math.hypot(*b.values())
        return (
            (sum(a[key] * b[key] for key in a) / norms) ** DEFAULT_KERNEL.degree
            if norms
            else 0
        )

    words = ["idiot", "idxiot", "idiom", "aaaaaa", "a", "", "größe", "日本語"]
    expected = [
        [compute_kernel(weigh_subsequences(a), weigh_subsequences(b)) for b in words]
        for a in words
    ]
    landmarks = Landmarks(DEFAULT_KERNEL, words)
    assert np.allclose(landmarks.similarities(words), expected, atol=1e-6)
    features = landmarks.project(words, landmarks.whitening())
    assert np.allclose(features @ features.T, expected, atol=1e-4)


def test_classifies_held_out_sentences(model):
    rng = random.Random(2)
    assert (
        model.probabilities(
            pa.array([make_sentence(rng, word) for word in INSULTS * 40])
        ).min()
        > 0.5
    )
    assert (
        model.probabilities(pa.array([make_sentence(rng) for _ in range(400)])).max()
        < 0.5
    )


def make_char_inserter(character: str, position: int):
    return lambda word: word[:position] + character + word[position:]


@pytest.mark.parametrize(
    "disguise",
    [
        ".".join,
        " ".join,
        str.upper,
        make_char_inserter("*", 2),
        lambda word: word[:3] + word[2:],
        make_char_inserter("x", 3),
    ],
    ids=["dotted", "spaced", "shouted", "starred", "doubled", "inserted"],
)
def test_detects_insults_with_unseen_obfuscations(model, disguise):
    rng = random.Random(3)
    assert (
        model.probabilities(
            pa.array([make_sentence(rng, disguise(word)) for word in INSULTS])
        ).min()
        > 0.5
    )


def test_drop_toxic_handles_long_texts_and_edge_cases(documents, model):
    long_text = " ".join(random.Random(4).choices(BENIGN_WORDS[:800], k=300_000))
    clean_rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (4, "?! 12"),
        (5, long_text),
        (6, "z" * 100_000),
        (2, ""),
    ]
    toxic_rows = [
        (7, f"{long_text} stupid worthless idiot"),
        (8, "you idiot"),
        (8, "you idiot"),
    ]
    assert collect_passthrough_docs(
        drop_toxic(documents(clean_rows + toxic_rows), model)
    ) == Counter(clean_rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    models = [
        train_toxicity(df, max_examples=100, max_bytes=5000)
        for df in (examples, examples.repartition(5))
    ]
    assert np.array_equal(models[0].calibration, models[1].calibration)
    assert not np.array_equal(
        models[0].calibration, train_toxicity(examples, max_examples=100).calibration
    )


def test_pickled_model_excludes_cache(model):
    texts = pa.array(["you idiot", "a path"])
    scores = model.probabilities(texts)
    pickled = pickle.dumps(model)
    assert len(pickled) < 2**20 and np.array_equal(
        pickle.loads(pickled).probabilities(texts), scores
    )


@pytest.mark.parametrize(
    "rows", [[], [("fine", 0)], [("idiot", 1), (None, 0)], [("", 1), ("12", 0)]]
)
def test_keeps_all_rows_when_a_class_has_no_training_words(frame, documents, rows):
    model = train_toxicity(frame("text string, toxic int", rows))
    assert drop_toxic(documents([(1, "idiot"), (2, None)]), model).count() == 2
