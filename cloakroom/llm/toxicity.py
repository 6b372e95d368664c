"""Document toxicity scoring with a string-kernel classifier that tolerates gaps and inserted characters in words.

The classifier assigns each word a margin. Only a text's highest margins are used, so that a few toxic words are not
diluted in a long text, and logistic regression maps them to a probability. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

from cloakroom.llm.string_kernel import Landmarks, SubsequenceKernel, WordClassifier
from cloakroom.llm.tasks import (
    FingerprintTable,
    fingerprints,
    map_texts,
    broadcast_model,
    to_objects,
)
from cloakroom.schema import column
from cloakroom.sources.scratch import ScratchDir

THRESHOLD = 0.5
MAX_EXAMPLES = 6000
DEFAULT_KERNEL = SubsequenceKernel(length=3, max_gaps=2, decay=0.5, degree=2)

_TOP_TOXIC_WORDS = 3
# Margins are clipped to this value so that an obfuscated toxic word weighs nearly as much as a plain one.
_CONFIDENT_MARGIN = 0.5
_SPELLED_OUT_LETTERS = 4
_WINDOW_LETTERS = 24
_CACHE_SLOTS = 2**22

# Number of random words and of top-ranked toxic candidates taken from the sample to fit a classifier.
_RANDOM_WORDS = 6000
_SUSPECT_WORDS = 3000
_STEM_KERNEL = SubsequenceKernel(length=5, max_gaps=0, decay=1, degree=1)
# A toxic word in at least this many toxic texts is augmented with obfuscations, each at this fraction of its weight.
_MIN_SUPPORT_TEXTS = 5
_OBFUSCATION_WEIGHT = 0.6


@dataclass(frozen=True)
class _WordIndex:
    """The vocabulary (``distinct``) of a batch of texts, and the word indices of each text (``by_text``)."""

    distinct: pa.Array
    by_text: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> _WordIndex:
        """Split on whitespace, lowercase and strip non-letters. Letters s p e l l e d out also form a word."""
        tokens = pc.utf8_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        encoded_tokens = tokens.flatten().dictionary_encode()
        words = pc.replace_substring_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", ""
        ).dictionary_encode()
        word_ids = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
        offsets = tokens.offsets.to_numpy()
        by_text = [word_ids[start:end] for start, end in pairwise(offsets)]

        letter_idx = np.flatnonzero(
            (pc.utf8_length(words.dictionary).to_numpy() == 1)[word_ids]
        )
        text_ids = np.searchsorted(offsets, letter_idx, "right") - 1
        run_starts = np.flatnonzero(np.diff(letter_idx + text_ids, prepend=-2) != 1)
        run_lengths = np.diff(run_starts, append=len(letter_idx))
        long_enough = run_lengths >= _SPELLED_OUT_LETTERS
        merged = []
        for start, length in zip(run_starts[long_enough], run_lengths[long_enough]):
            by_text[text_ids[start]] = np.append(
                by_text[text_ids[start]], len(words.dictionary) + len(merged)
            )
            merged.append(
                "".join(
                    to_objects(
                        words.dictionary.take(
                            word_ids[letter_idx[start : start + length]]
                        )
                    )
                )
            )
        return cls(
            pa.concat_arrays([words.dictionary, pa.array(merged, pa.large_string())]),
            by_text,
        )

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return one feature row per text: its highest word margins, its scaled log length and an intercept."""
        features = np.ones((len(self.by_text), _TOP_TOXIC_WORDS + 2))
        padding = np.full(_TOP_TOXIC_WORDS, -1, np.float32)
        for row, word_ids in zip(features, self.by_text):
            top_margins = np.sort(np.concatenate([padding, margins[word_ids]]))[
                -_TOP_TOXIC_WORDS:
            ]
            row[:_TOP_TOXIC_WORDS] = top_margins.clip(max=_CONFIDENT_MARGIN)
            row[_TOP_TOXIC_WORDS] = np.log1p(len(word_ids)) / 5
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, picklable toxicity scorer of a few hundred kilobytes."""

    machine: WordClassifier | None
    calibration: np.ndarray

    def __reduce__(self):
        return ToxicityModel, (self.machine, self.calibration)

    def probability(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the text is toxic. A null text, or one without letters, scores 0."""
        model = broadcast_model(spark, self)
        return map_texts(
            text, lambda texts: pa.array(model.value.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.machine is None:
            return np.zeros(len(texts))
        words = _WordIndex.of(texts)
        margins = self._cache.get_or_compute(
            fingerprints(words.distinct),
            lambda idx: _word_margins(
                self.machine, to_objects(words.distinct.take(idx))
            ),
        )
        has_letters = to_objects(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        return has_letters * _sigmoid(words.evidence(margins) @ self.calibration)

    @cached_property
    def _cache(self) -> FingerprintTable:
        return FingerprintTable(_CACHE_SLOTS, np.float32)


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Materialize labelled documents for `train_toxicity`, at most ``max_examples`` per class.

    Labels are sampled first by a hash of the id, so they are small enough to broadcast and the corpus is not shuffled.
    """
    valid_labels = (
        labels.select(column(id), column(label).cast("boolean"))
        .toDF(id, label)
        .dropna()
    )
    toxic, clean = (
        valid_labels.filter(column(label) == value)
        .orderBy(xxhash64(column(id)))
        .limit(max_examples)
        for value in (True, False)
    )
    return ScratchDir(docs.sparkSession, "examples").keep(
        docs.drop(label).join(broadcast(toxic.union(clean)), id)
    )


def train_toxicity(
    examples: DataFrame,
    text: str = "text",
    label: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = 16 * 2**20,
    landmarks: int = 384,
    kernel: SubsequenceKernel = DEFAULT_KERNEL,
) -> ToxicityModel:
    """Train a model on labelled sentences or longer texts. A true or non-zero label marks a text as toxic.

    Training runs on the driver, on a hash-based sample of whole texts: at most ``max_examples`` texts and
    ``max_bytes`` bytes, with half of each limit per class. Rows without letters or a label are ignored, and duplicate
    rows count once. If either class has no examples, the returned model scores every text 0.
    """
    df = examples.select(
        make_valid_utf8(column(text)), column(label).cast("boolean")
    ).toDF("text", "toxic")
    df = df.dropna().withColumns(
        {"draw": xxhash64("text", "toxic"), "bytes": octet_length("text")}
    )
    df = df.filter((col("bytes") <= max_bytes // 2) & col("text").rlike(r"\pL"))
    sampled_hashes = []
    with ScratchDir(examples.sparkSession, "draws") as scratch:
        hashes_df = scratch.keep(df.drop("text").distinct())
        for is_toxic in (True, False):
            sample = (
                hashes_df.filter(col("toxic") == is_toxic)
                .orderBy("draw")
                .limit(max_examples // 2)
                .toArrow()
            )
            sampled_hashes.append(
                sample["draw"].to_numpy()[
                    np.cumsum(sample["bytes"].to_numpy()) <= max_bytes // 2
                ]
            )
    if not all(map(len, sampled_hashes)):
        return ToxicityModel(None, np.zeros(_TOP_TOXIC_WORDS + 2))
    hash_cutoff = when(col("toxic"), int(sampled_hashes[0][-1])).otherwise(
        int(sampled_hashes[1][-1])
    )
    table = df.filter(col("draw") <= hash_cutoff).distinct().toArrow().sort_by("draw")

    words = _WordIndex.of(table["text"].combine_chunks())
    is_toxic = table["toxic"].to_numpy()
    pa.default_memory_pool().release_unused()
    classifier = _fit_word_classifier(words, is_toxic, kernel, landmarks)
    margins = _word_margins(classifier, to_objects(words.distinct))
    return ToxicityModel(classifier, _fit_logistic(words.evidence(margins), is_toxic))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the documents that score strictly below ``threshold``, with all their columns.

    A score depends only on the row's text, so duplicates are kept or dropped together. Null and empty texts are kept.
    """
    return docs.filter(model.probability(docs.sparkSession, column(text)) < threshold)


def _word_margins(classifier: WordClassifier, words: Sequence[str]) -> np.ndarray:
    """Return each word's margin. Long words, as in scripts without spaces, get the maximum over sliding windows."""
    margins = classifier.margins([word[:_WINDOW_LETTERS] for word in words])
    step = _WINDOW_LETTERS // 2
    long_words = [
        (i, word) for i, word in enumerate(words) if len(word) > _WINDOW_LETTERS
    ]
    windows = [
        (i, start)
        for i, word in long_words
        for start in range(step, len(word) - step, step)
    ]
    if windows:
        window_margins = classifier.margins(
            [words[i][start : start + _WINDOW_LETTERS] for i, start in windows]
        )
        np.maximum.at(margins, [i for i, _ in windows], window_margins)
    return margins


def _fit_word_classifier(
    words: _WordIndex, labels: np.ndarray, kernel: SubsequenceKernel, landmarks: int
) -> WordClassifier:
    """Fit a word classifier by weak supervision: words have no labels, so each inherits the label of its text.

    Benign words appear with both labels and score negative, because toxic texts get a tenth of the weight. The
    first pass trains on the words most associated with toxic texts. The second adds the first pass's top-scoring
    words, including false positives, and obfuscated variants of the toxic words.
    """
    vocabulary = to_objects(words.distinct)
    rng = np.random.default_rng(0)
    n_clean, n_toxic = counts = np.zeros((2, len(vocabulary)))
    for word_ids, label in zip(words.by_text, labels):
        counts[int(label), word_ids] += 1
    damping = np.sqrt(n_clean + n_toxic)
    pos_weights = n_toxic / damping * n_clean.sum() / (9 * n_toxic.sum())
    neg_weights = n_clean / damping
    eligible_ids = np.flatnonzero(
        pc.utf8_length(words.distinct).to_numpy() <= 4 * _WINDOW_LETTERS
    )

    def rank_by_score(scores: np.ndarray) -> np.ndarray:
        return eligible_ids[np.argsort(-scores, kind="stable")]

    def fit(
        landmark_ids: np.ndarray, train_ids: np.ndarray, augment_ids: np.ndarray
    ) -> WordClassifier:
        variants = [
            (i, variant)
            for i in augment_ids
            for variant in _obfuscate_word(vocabulary[i], rng)
        ]
        return WordClassifier.fit(
            Landmarks(kernel, [*vocabulary[landmark_ids], string.ascii_lowercase]),
            [*vocabulary[train_ids], *(variant for _, variant in variants)],
            np.concatenate(
                [
                    pos_weights[train_ids],
                    [pos_weights[i] * _OBFUSCATION_WEIGHT for i, _ in variants],
                ]
            ),
            np.concatenate([neg_weights[train_ids], np.zeros(len(variants))]),
        )

    ranked_ids = rank_by_score(
        _toxic_association(vocabulary[eligible_ids], counts[:, eligible_ids])
    )
    train_ids = np.union1d(
        rng.permutation(eligible_ids)[:_RANDOM_WORDS], ranked_ids[:_SUSPECT_WORDS]
    )
    margins = fit(ranked_ids[:landmarks], train_ids, eligible_ids[:0]).margins(
        vocabulary[eligible_ids]
    )

    ranked_ids = rank_by_score(margins)
    is_mostly_toxic = (n_toxic > n_clean)[ranked_ids]
    toxic_ids = ranked_ids[is_mostly_toxic][: landmarks // 2]
    landmark_ids = np.concatenate(
        [toxic_ids, ranked_ids[~is_mostly_toxic][: landmarks - len(toxic_ids)]]
    )
    augment_ids = np.intersect1d(
        toxic_ids[n_toxic[toxic_ids] >= _MIN_SUPPORT_TEXTS], eligible_ids[margins > 0]
    )
    return fit(
        landmark_ids, np.union1d(train_ids, ranked_ids[:_SUSPECT_WORDS]), augment_ids
    )


def _toxic_association(words: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """Return each word's toxic rate plus the highest among its stems. Stems catch toxic words with many rare forms."""

    def smoothed_rate(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        return n_toxic / (n_toxic + n_clean + 8)

    starts = range(0, len(words), 2**14)
    batches = [
        _STEM_KERNEL.features(words[start : start + starts.step])[:2]
        for start in starts
    ]
    word_ids = np.concatenate(
        [
            np.empty(0, int),
            *(indices + start for start, (indices, _) in zip(starts, batches)),
        ]
    )
    _, stems = np.unique(
        np.concatenate([np.empty(0, int), *(keys for _, keys in batches)]),
        return_inverse=True,
    )
    stem_scores = np.zeros(len(words))
    np.maximum.at(
        stem_scores,
        word_ids,
        smoothed_rate(*(np.bincount(stems, row[word_ids]) for row in counts))[stems],
    )
    return stem_scores + smoothed_rate(*counts)


def _obfuscate_word(word: str, rng: np.random.Generator) -> list[str]:
    """Return one variant of the word per position, with a random letter inserted there."""
    letters = rng.choice(list(string.ascii_lowercase), len(word) + 1)
    return [word[:i] + letter + word[i:] for i, letter in enumerate(letters)]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.3
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
