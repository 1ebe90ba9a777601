import random
import re
from fractions import Fraction

import numpy as np
import pytest

from lossrun.llm import jaccard_join
from lossrun.llm.jaccard_rows import SimilarityConfig, build_pruned_rows
from lossrun.llm.links import summarise_links
from lossrun.llm.sparse_product import count_overlaps
from tests.llm.support import (
    brute_force_components,
    documents,
    sort_nulls_last,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.work import recorded_work


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
    return " ".join(words)


def append_unique_words(template, doc_index, own_words):
    return " ".join([template, *(f"own{doc_index}-{n}" for n in range(own_words))])


@pytest.fixture(scope="module")
def corpus():
    tokens = [f"n{i}" for i in range(400)]
    texts = [None, None, "", " \t", "one", " ONE\n", "one two", "two one"]
    texts += ["É x", "é x", "a\xa0b", "a b"]
    texts += ["x x x", "x " * 50, "x x", " ".join(tokens[:12]), " ".join(tokens[:11])]
    texts += [" ".join(tokens[100 + 3 * n :][:80]) for n in range(25)]
    texts += [apply_random_edits(generate_text(1, 150), n, n % 5) for n in range(70)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(n, n % 25)}" for n in range(100, 150)
    ]
    texts += [generate_text(n, 40, vocabulary=4) for n in range(40)]
    texts += [
        generate_text(3, 60_000),
        generate_text(3, 59_000),
        f"{generate_text(3, 30_000)} {generate_text(4, 30_000)}",
    ]
    texts += [
        append_unique_words(generate_text(6, 44), n, own_words=n // 3)
        for n in range(2, 40)
    ]
    texts += [
        append_unique_words(generate_text(7, 44), n, own_words=4 + n % 2 * 4)
        for n in range(40, 46)
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    texts += [texts[20], texts[21], "alone", generate_text(5, 9), generate_text(5, 9)]
    return texts, [*ids, ids[20], None, None, 5000, 5000]


def expected_clusters(texts, ids, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))

    def are_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = brute_force_components(ids, are_linked)
    return [
        (i, len(s), min_id, degree)
        for i, s, (degree, min_id) in zip(ids, shingle_sets, components)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(3, 0.9, 8), (5, 0.8, 2048), (1, 0.5, 16)]
)
def test_clusters_match_brute_force(spark, corpus, width, threshold, tile_rows):
    df = with_clashing_columns(documents(spark, *corpus))
    result_df = jaccard_join.cluster_near_duplicates(df, width, threshold, tile_rows)
    assert collect_sorted_tuples(result_df) == sort_nulls_last(
        expected_clusters(*corpus, width, threshold)
    )


@pytest.mark.parametrize("tile_rows", [4, 2048])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, corpus, tile_rows
):
    df = with_clashing_columns(documents(spark, *corpus))
    deduplicated_df = jaccard_join.drop_near_duplicates(df, tile_rows=tile_rows)
    clusters = expected_clusters(*corpus, 5, 0.8)
    expected = {
        (i, text) for text, (i, _, min_id, _) in zip(corpus[0], clusters) if i == min_id
    }
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_nulls_last(
        expected
    )


def test_templated_documents_share_a_fingerprint_after_pruning(spark):
    df = documents(
        spark,
        [
            append_unique_words(generate_text(0, 100), n, own_words=2)
            for n in range(500)
        ],
    )
    pruned_df = build_pruned_rows(
        df.selectExpr("*", "doc_id AS text_hash"), SimilarityConfig(5, 0.8)
    )
    assert collect_sorted_tuples(
        pruned_df.dropna().groupBy("fingerprint").count(), "count"
    ) == [(500,)]


def test_deduplication_shuffle_scales_linearly_with_cluster_size(spark, tmp_path):
    def count_shuffled_rows(size):
        df = documents(
            spark,
            [
                apply_random_edits(generate_text(0, 200), n // 2, edits=2)
                for n in range(size)
            ],
        )
        with recorded_work(spark, tmp_path / str(size)) as metrics:
            assert collect_sorted_tuples(
                jaccard_join.drop_near_duplicates(df, tile_rows=16), "doc_id"
            ) == [(0,)]
        return sum(stage.rows_shuffled for stage in metrics.stages)

    assert count_shuffled_rows(8000) < 5 * count_shuffled_rows(2000)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).isEmpty()
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_counts_overlaps_across_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((500, 5000)) < np.where(np.arange(5000) < 1500, 0.5, 0.01)
    sets = [np.flatnonzero(row) for row in matrix]
    expected = matrix[:200].astype(float) @ matrix[200:].T
    assert (count_overlaps(sets[:200], sets[200:]) == expected).all()


def test_clique_is_summarised_as_one_row_per_node():
    nodes = np.arange(1000)
    summary = summarise_links(
        nodes[:, None] > nodes, nodes, nodes, nodes, np.full(1000, 2)
    )
    assert summary.to_pylist() == [
        {"node": n, "links": 2 * 999, "root": 0} for n in nodes
    ]
