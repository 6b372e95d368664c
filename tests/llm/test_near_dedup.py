import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cloakroom.llm import near_dedup
from cloakroom.llm.crowds import PrefixFilter
from cloakroom.llm.linking import LARGE_GROUP_BLOCKS, GroupLinker
from cloakroom.llm.minhash import MinHasher, sketch_distances
from cloakroom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from cloakroom.sources.scratch import ScratchDir
from tests.llm.helpers import to_multiset, collect_passthrough_docs, random_words


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force(texts: list) -> Counter:
    sets, labels = [shingle_set(text) for text in texts], list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_words(rng, 1)[0]
    return words


@pytest.mark.parametrize("block_rows", [8, 512])
def test_clusters_match_brute_force(documents, as_on_a_cluster, block_rows):
    rng = random.Random(5)
    base, passage, long_doc = (random_words(rng, count) for count in (150, 100, 900))
    edited = apply_random_edits(rng, base, 4)
    base_variants = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 4, 5]))
        for _ in range(120)
    ]
    edited_variants = [
        apply_random_edits(rng, edited, rng.choice([1, 2, 3])) for _ in range(40)
    ]
    passage_docs = [passage + random_words(rng, rng.randint(8, 30)) for _ in range(60)]
    sliding_windows = [long_doc[start : start + 100] for start in range(0, 400, 10)]
    texts = [
        " ".join(words)
        for words in [*base_variants, *edited_variants, *passage_docs, *sliding_windows]
    ]
    rng.shuffle(texts)
    assert to_multiset(
        find_near_duplicates(documents(enumerate(texts)), block_rows=block_rows)
    ) == brute_force(texts)


def test_shared_passage_does_not_create_large_groups(documents, monkeypatch):
    def link_spy(linker, members, scratch):
        max_group_sizes.append(
            members.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_link(linker, members, scratch)

    rng = random.Random(6)
    original_link = GroupLinker.link
    max_group_sizes = []
    monkeypatch.setattr(GroupLinker, "link", link_spy)
    passage = random_words(rng, 100)
    passage_docs = [
        passage + random_words(rng, suffix_len)
        for suffix_len in [30] * 800 + [2, 8, 14, 20, 23, 24, 25]
    ]
    texts = [
        " ".join(words)
        for words in passage_docs
        + [apply_random_edits(rng, words, 3) for words in passage_docs[:60]]
    ]
    assert to_multiset(
        find_near_duplicates(documents(enumerate(texts)), block_rows=8)
    ) == brute_force(texts)
    assert max(max_group_sizes) <= 64


def test_variants_similar_only_to_original_are_not_compared_pairwise(
    documents, monkeypatch
):
    def link_outliers_spy(linker, rows, scratch):
        if linker.prepare.func is near_dedup._build_set_matcher:
            outlier_counts.extend(
                to_multiset(rows.filter("NOT in_core"), "group").values()
            )
        return link_outliers(linker, rows, scratch)

    rng = random.Random(7)
    link_outliers = GroupLinker._link_strays
    outlier_counts = []
    monkeypatch.setattr(GroupLinker, "_link_strays", link_outliers_spy)
    original = random_words(rng, 120)
    close, distant = (
        [apply_random_edits(rng, original, num_edits) for _ in range(300)]
        for num_edits in (2, 4)
    )
    distant_variants = [apply_random_edits(rng, words, 1) for words in distant[:30]]
    texts = [
        " ".join(words) for words in [*close, original, *distant, *distant_variants]
    ]
    assert to_multiset(
        find_near_duplicates(documents(enumerate(texts)), block_rows=8)
    ) == brute_force(texts)
    assert all(count <= LARGE_GROUP_BLOCKS * 8 for count in outlier_counts)


def test_prefix_filter_preserves_all_similar_pairs(spark, frame):
    rng = random.Random(8)
    original = random_words(rng, 90)
    variants = [
        apply_random_edits(rng, original[: rng.randint(80, 90)], rng.randint(0, 3))
        for _ in range(150)
    ]
    texts = [
        " ".join(words)
        for words in variants
        + [apply_random_edits(rng, words, 1) for words in variants]
    ]
    df = frame(
        "group long, id long, payload binary",
        [(0, n, text.encode()) for n, text in enumerate(texts)],
    )
    retained_df, regrouped_df = PrefixFilter(
        df, MinHasher(), Fraction(4, 5), ScratchDir(spark, "test")
    ).break_up(df, 8)
    groups = defaultdict(set)
    for group, id in to_multiset(retained_df) + to_multiset(
        regrouped_df, "group", "id"
    ):
        groups[id].add(group)
    pairs = combinations(enumerate(map(shingle_set, texts)), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert similar_pairs and all(groups[a] & groups[b] for a, b in similar_pairs)
    assert retained_df.count() < len(texts)


def test_edge_case_texts_and_threshold_boundary(documents):
    words = random_words(random.Random(1), 40)
    long_doc = random_words(random.Random(2), 200_000)
    texts = [
        None,
        None,
        "",
        " \n\t",
        "One",
        "one\r\n",
        "ÉTÉ",
        "été",
        "a b",
        "b a",
        "a\xa0b",
        "x " * 50,
        "x " * 9,
    ]
    texts += [
        " ".join(part)
        for part in (
            words[:24],
            words[:20],
            words[20:],
            words[20:36],
            long_doc,
            long_doc[100:],
        )
    ]
    actual = to_multiset(find_near_duplicates(documents(enumerate(texts))))
    assert actual == brute_force(texts)
    assert (14, 16, 13, False) in actual and (16, 12, 16, True) in actual


def test_keeps_one_row_per_cluster(documents):
    rows = [
        (3, "same text"),
        (3, "same text"),
        (4, "Same  text"),
        (None, "same text"),
        (5, None),
        (6, None),
    ]
    deduplicated = collect_passthrough_docs(drop_near_duplicates(documents(rows)))
    assert deduplicated == Counter(
        [(3, "same text"), (None, "same text"), (5, None), (6, None)]
    )


def test_link_count_is_linear_for_large_duplicate_group(spark, frame):
    def match_all(payloads):
        assert len(payloads) < 250
        return lambda row, candidates: np.ones(len(candidates), bool)

    members_df = frame(
        "group long, id long, payload binary",
        [(1, doc_id, b"x") for doc_id in range(5000)],
    )
    links = (
        GroupLinker(match_all, block_rows=100)
        .link(members_df, ScratchDir(spark, "test"))
        .collect()
    )
    assert len(links) == 4999 and len({link.leader for link in links}) == 1


@pytest.mark.parametrize("similarity, error", [(0.8, 0.03), (0.95, 0.015)])
def test_odd_sketches_estimate_high_similarities(similarity, error):
    hasher = MinHasher()
    rng = np.random.default_rng(3)
    num_exclusive = round(200 * (1 - similarity) / 2)
    unions = rng.integers(0, 2**64, (500, 200), np.uint64)
    signatures = [
        hasher.signatures(list(part))
        for part in (unions[:, num_exclusive:], unions[:, :-num_exclusive])
    ]
    distances = sketch_distances(*map(hasher.odd_sketches, signatures))
    estimates = hasher.estimate_similarity(distances)
    assert abs(estimates.mean() - similarity) < 0.005 and estimates.std() < error
    assert distances.max() < hasher.distance_limit(similarity)
    shared_bands = np.equal(*map(hasher.band_keys, signatures))
    assert shared_bands.any(axis=1).all()
    assert shared_bands.mean() == pytest.approx(similarity**hasher.band_rows, abs=0.02)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("aAbé\0\x08\t\n\x0b\r\x0e\x1f \x85\xa0", max_size=40)),
    st.sampled_from([1, 2, 5]),
)
@example(
    [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "A" * 8,
        "a" * 8,
        "a" * 9,
        "a",
        "a\0",
        "\0a",
        "\0",
        "\0\0",
    ],
    1,
)
@example([], 5)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    encoded = [None if text is None else text.encode() for text in texts]
    hashed = [
        hashes.tolist()
        for hashes in MinHasher(shingle_words=width).shingle_sets(encoded)
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(hashed[a]) & set(hashed[b])) == len(expected[a] & expected[b])


def test_signatures_are_independent_of_batching():
    hasher = MinHasher()
    rng = np.random.default_rng(4)
    sets = [
        rng.integers(0, 2**64, size, np.uint64)
        for size in (0, 1, 2**16 - 1, 0, 300, 150_000, 2, 0)
    ]
    for signature, shingles in zip(hasher.signatures(sets), sets, strict=True):
        partial_signatures = [
            hasher.signatures([part])[0] for part in np.array_split(shingles, 7)
        ]
        assert (signature == np.min(partial_signatures, axis=0)).all()
    assert hasher.signatures([]).shape == (0, hasher.samples)
