import math

import numpy as np
import pytest

from lossrun.llm import vector_search
from lossrun.llm.bit_slices import BitSlicedIndex, pack_bits
from tests.llm.support import (
    sort_nulls_last,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("largest", [0, 1, 256, 2**28])
@pytest.mark.parametrize("rows", [1, 3, 64, 333])
def test_bit_sliced_index_matches_dot_product_ranking(rows, largest):
    rng = np.random.default_rng(rows)
    vectors, queries = (rng.integers(-largest, largest + 1, (n, 12)) for n in (rows, 9))
    queries[0], queries[1] = 0, -largest
    eligible = rng.random((9, rows)) < 0.9
    actual = BitSlicedIndex.build(vectors).top(queries, pack_bits(eligible), k=5)
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(queries @ vectors.T)
        for row in sorted(
            np.flatnonzero(eligible[query]), key=lambda row: -scores[row]
        )[:5]
    ]
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize("block_rows", [20, 16_384])
def test_search_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    valid_rows = [(n - 50, rng.normal(0, 0.3, 6).tolist()) for n in range(150)]
    valid_rows += [(n, valid_rows[0][1]) for n in range(200, 260)] + valid_rows[:3]
    valid_rows += [
        (300, [0.0] * 6),
        (303, [1.0, -0.001]),
        (304, [-5.0, 1e4]),
        (306, []),
        (309, []),
    ]
    invalid_embeddings = [
        None,
        [None] * 6,
        [math.nan] * 6,
        [-math.inf] * 6,
        [1e300] * 6,
    ]
    rows = [
        *valid_rows,
        *zip(range(600, 700, 3), invalid_embeddings),
        (None, [1.0] * 6),
    ]

    quantised = [
        (i, tuple(math.floor(256 * x) for x in vector)) for i, vector in valid_rows
    ]
    expected = []
    for query_id, query in {row for row in quantised if row[0] % 3 == 0}:
        candidates = (
            row for row in quantised if row[0] != query_id and len(row[1]) == len(query)
        )
        top_k = sorted((-math.sumprod(query, vector), i) for i, vector in candidates)[
            :5
        ]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]

    vectors_df = vector_search.quantise(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    index = vector_search.build_index(vectors_df, block_rows)
    result_df = vector_search.search(
        index, vectors_df.filter("vec_id % 3 = 0"), 5, block_rows
    )
    assert collect_sorted_tuples(result_df) == sort_nulls_last(expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = vector_search.quantise(spark.createDataFrame(rows, SCHEMA))
    assert vector_search.search(
        vector_search.build_index(vectors_df), vectors_df, 5
    ).isEmpty()
