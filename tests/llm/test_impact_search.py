import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cloakroom.llm.impact_search import TopMatches, Shard, build_index, quantize, search
from tests.llm.helpers import to_multiset, get_final_plan

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors: dict, queries: dict, k: int, skip_own_id: bool) -> Counter:
    result = Counter()
    for query_id, query in queries.items():
        candidates = [
            (vec_id, vec)
            for vec_id, vec in vectors.items()
            if not (skip_own_id and vec_id == query_id)
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
        )
        result.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )
    return result


@pytest.mark.parametrize("spread", [1, 40, 10**6], ids=["many_ties", "bytes", "wide"])
def test_sharded_search_with_query_blocks_matches_brute_force(frame, spread):
    matrix = np.random.default_rng(spread).normal(0, spread, (900, 12)).astype(int)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -5))
    queries = {vec_id: vec for vec_id, vec in vectors.items() if vec_id % 7 == 0}
    index = build_index(frame(VECTOR_SCHEMA, vectors.items()), shard_rows=100)
    matches_df = search(
        index,
        frame(VECTOR_SCHEMA, queries.items()),
        5,
        skip_own_id=True,
        block_queries=50,
    )
    assert to_multiset(matches_df) == brute_force(vectors, queries, 5, skip_own_id=True)
    assert not any(
        node in get_final_plan(matches_df) for node in ("Cartesian", "Broadcast")
    )


def test_search_terminates_early_only_when_top_k_is_guaranteed(frame):
    def get_scan_fractions(matrix: np.ndarray) -> np.ndarray:
        shard = Shard(
            build_index(frame(VECTOR_SCHEMA, enumerate(matrix.tolist()))).toArrow()
        )
        return shard.search(
            TopMatches(matrix[:50], np.arange(50), k=5, skip_own_id=True)
        )

    heavy_tailed = (np.random.default_rng(1).laplace(0, 1, (1500, 32)) * 20).astype(int)
    assert np.mean(get_scan_fractions(heavy_tailed)) < 0.7
    assert np.all(get_scan_fractions(np.tile(heavy_tailed[0], (1500, 1))) == 1)


def test_search_handles_edge_case_rows(frame):
    valid_vectors = {
        1: [3, -2],
        2: [3, -2],
        3: [],
        4: [0, 0, 0],
        5: [-1, 5, 7, 9],
        6: [2**30, -(2**30)],
    }
    df = frame(
        VECTOR_SCHEMA,
        [
            *valid_vectors.items(),
            (1, [3, -2]),
            (None, [9, 9]),
            (7, None),
            (8, [1, None]),
        ],
    )
    df = df.withColumns({"id": lit("x"), "lane": lit("x"), "score": lit("x")})
    for skip_own_id in (True, False):
        matches_df = search(build_index(df), df, 10, skip_own_id=skip_own_id)
        assert to_multiset(matches_df) == brute_force(
            valid_vectors, valid_vectors, 10, skip_own_id
        )


def test_scores_saturate_on_int64_overflow(frame):
    df = frame(VECTOR_SCHEMA, [(1, [2**62, 2**62]), (2, [-(2**63), 0]), (3, [1, 0])])
    matches_df = search(build_index(df), df.filter("vec_id = 1"), 3)
    assert to_multiset(matches_df, "match_id", "score") == Counter(
        [(1, 2**63 - 1), (3, 2**62), (2, -(2**63))]
    )


def test_search_handles_empty_inputs(frame):
    empty_df = frame(VECTOR_SCHEMA, [])
    one_row_df = frame(VECTOR_SCHEMA, [(0, [1])])
    empty_vec_df = frame(VECTOR_SCHEMA, [(5, [])])
    assert search(build_index(empty_df), one_row_df, 5).count() == 0
    assert search(build_index(one_row_df), empty_df, 5).count() == 0
    assert search(build_index(one_row_df), one_row_df, 5, skip_own_id=True).count() == 0
    assert to_multiset(search(build_index(empty_vec_df), one_row_df, 5)) == Counter(
        [(0, 1, 5, 0)]
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(frame):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = frame("vector array<float>", [(vec,) for vec in vectors])
    assert [row[0] for row in df.select(quantize(col("vector"))).collect()] == [
        [128, -1, 255],
        [],
        *[None] * 4,
    ]
