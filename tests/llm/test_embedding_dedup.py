import math

import numpy as np
import pytest

from lossrun.llm import embedding_dedup
from tests.llm.support import (
    brute_force_components,
    sort_nulls_last,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def cosine(a, b):
    if (
        not a
        or not b
        or len(a) != len(b)
        or not all(x is not None and math.isfinite(x) for x in a + b)
    ):
        return -1
    if not any(a) or not any(b):
        return -1
    a, b = np.divide(a, max(map(abs, a))), np.divide(b, max(map(abs, b)))
    return a @ b / math.sqrt((a @ a) * (b @ b))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 24)) * np.linspace(3, 0.3, 24)
    vectors = [
        (centroids[n % 6] + rng.normal(0, 0.27, 24)).tolist() for n in range(180)
    ]
    vectors += [vectors[0]] * 60 + [[3 * x for x in vectors[1]]]
    vectors += [[math.cos(n / 6), math.sin(n / 6)] for n in range(12)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors += [*invalid_vectors, *invalid_vectors, [1e200, 1e200], [1e-200, 1e-200]]
    labels = [
        None if n % 37 == 36 else int(n % 5 == 0 and n < 240)
        for n in range(len(vectors))
    ]
    records = list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))
    return [*records, records[3], (None, *records[4][1:]), (None, None, None)]


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_clusters_match_brute_force(spark, rows, block_rows):
    ids, vectors, labels = zip(*rows)

    def are_linked(i, j):
        return (
            labels[i] == labels[j] is not None
            and cosine(vectors[i], vectors[j]) >= 0.98
        )

    components = zip(ids, brute_force_components(ids, are_linked))
    expected = [
        (i, degree, min_id, i is not None and i == min_id)
        for i, (degree, min_id) in components
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_tuples(
        embedding_dedup.cluster_embedding_duplicates(df, 0.98, block_rows)
    ) == sort_nulls_last(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.cluster_embedding_duplicates(
        spark.createDataFrame([], SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("threshold", [0.3, 0.9, 0.98])
def test_early_termination_preserves_all_matches(threshold):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(150, 70)), 4, axis=0) + rng.normal(
        0, 0.14, (600, 70)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    matcher = embedding_dedup.CosineMatcher(np.linalg.svd(unit_vectors)[2].T, threshold)
    expected = unit_vectors @ unit_vectors.T >= threshold
    assert (matcher.links(vectors) == np.triu(expected, 1)).all()
    assert (matcher.links(vectors[::2], vectors[1::2]) == expected[::2, 1::2]).all()


def test_cosine_threshold_is_exact_and_inclusive():
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(4, 4)))[0]
    candidates = np.array([[49, 9, 3, 3], [49, 9, 3, 3 + 1e-10]])
    matches = embedding_dedup.CosineMatcher(rotation, 0.98).links(
        np.eye(1, 4), candidates
    )
    assert matches.tolist() == [[True, False]]


def test_principal_axes_are_sorted_by_descending_variance(spark):
    vectors = [([n % 3 / 10, 0.0, (-1.0) ** n],) for n in range(30)]
    axes = embedding_dedup.compute_principal_axes(
        spark.createDataFrame(vectors, "vector array<double>")
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [2, 0, 1]


def test_nearby_vectors_share_a_cell_with_low_fanout():
    rng = np.random.default_rng(3)
    points = rng.normal(0, 0.125, (300, 16))
    directions = rng.normal(size=(300, 16))
    nearby_points = points + 0.199 * directions / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    row_indices, cells = embedding_dedup.find_cells_within_radius(
        np.vstack([points, nearby_points]), reach=0.2
    )
    probes = set(zip(row_indices, cells))
    assert all(
        (n, cells[n + 300]) in probes or (n + 300, cells[n]) in probes
        for n in range(300)
    )
    assert len(probes) == len(row_indices) < 0.04 * 600 * 2**16
