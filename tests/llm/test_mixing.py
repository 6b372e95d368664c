import math
import random
from collections import Counter, defaultdict

import pytest

from cloakroom.llm.mixing import Mixture
from tests.llm.helpers import to_multiset, collect_passthrough_docs


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sources = (
        ["B"] * 3000 + ["a"] * 900 + ["￿"] * 20 + ["\U00010000"] * 700 + [None] * 400
    )
    return [
        (doc_id, "word " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute each source's capped target word count by bisecting on the words allocated per unit of weight."""
    low, high = 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        targets = {
            source: min(3 * size, mid * weights.get(source, 0))
            for source, size in sizes.items()
        }
        low, high = (
            (mid, high) if sum(targets.values()) < sum(sizes.values()) else (low, mid)
        )
    return targets


@pytest.mark.parametrize(
    "weights, by_source",
    [
        ((1, 2, 3), {"B": 1, "a": 2, "￿": 3, "\U00010000": 1, None: 2}),
        ({"a": 5, None: 0.5, "absent": 9}, {"a": 5, None: 0.5}),
    ],
    ids=["in_turn", "by_name"],
)
def test_sampled_source_sizes_approximate_capped_targets(
    documents, rows, as_on_a_cluster, weights, by_source
):
    sizes, sampled_sizes = Counter(), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = compute_expected_targets(sizes, by_source)
    for row in Mixture(weights).plan(documents(rows)).collect():
        source = rows[row.id][2]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(expected[source]),
        )
        assert (
            math.floor(row.target / row.source_size)
            <= row.copies
            <= math.ceil(row.target / row.source_size)
            <= 3
        )
        sampled_sizes[source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(expected, rel=0.02)


def test_mix_matches_plan_regardless_of_partitioning(documents, rows):
    mixture = Mixture((1, 2, 3))
    docs = documents(rows)
    plan = to_multiset(mixture.plan(docs), "id", "copies")
    assert collect_passthrough_docs(mixture.mix(docs.repartition(7))) == +Counter(
        {rows[id][:2]: copies for id, copies in plan}
    )
    assert to_multiset(Mixture((1, 2, 3), seed=100).plan(docs), "id", "copies") != plan


def test_plan_handles_edge_case_rows(documents):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (None, "x\xa0y\x0bz", "b"),
        *[(4, "w " * 400_000, None)] * 2,
    ]
    plan = to_multiset(
        Mixture((1, 2, 3)).plan(documents(rows)), "id", "size", "source_size", "target"
    )
    assert plan == Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (None, 2, 2, 6),
            *[(4, 400_000, 800_000, 799_996)] * 2,
        ]
    )
    assert to_multiset(
        Mixture((1,)).plan(documents(rows[:2])), "target", "copies"
    ) == Counter({(0, 0): 2})
