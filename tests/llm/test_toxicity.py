"""The "toxic" texts in this module are synthetic and use nonsense stems in place of insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lossrun.llm import queries, toxicity
from lossrun.llm.block_max import BlockMaxIndex
from lossrun.llm.neighbour_vote import KnnClassifier
from lossrun.llm.terms import count_terms
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["Grumb", "snarv"]) + rng.choice("abcdefgh") + "!"
        for _ in range(num_words)
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_block_max_search_matches_brute_force(block_size):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 3, (500, 40)) * (rng.random((500, 40)) < 0.05)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    indices, similarities = BlockMaxIndex(vectors[:300], block_size).nearest(
        vectors[250:], 12
    )
    exact_similarities = (vectors[250:] @ vectors[:300].T).round(12)
    expected_indices = np.argsort(-exact_similarities, axis=1, kind="stable")[:, :12]
    assert (
        similarities == np.take_along_axis(exact_similarities, expected_indices, axis=1)
    ).all()
    assert (indices == np.where(similarities > 0, expected_indices, -1)).all()


def test_count_terms_matches_words_and_prefixes():
    texts = pa.array(["«Ärger», ärgerlich/ärg. ab", None, "verärgert"])
    counts, _ = count_terms(texts, pa.array(["ärg*", "ärger", "ab", "ab*"]))
    assert list(zip(counts.texts, counts.terms, counts.counts)) == [
        (0, 0, 3),
        (0, 1, 1),
        (0, 2, 1),
    ]
    assert counts.words.tolist() == [3, 0, 1]


def test_scores_are_calibrated():
    rng = np.random.default_rng(1)
    angles = rng.uniform(0, np.pi / 2, 8000)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = rng.random(8000) < np.sin(angles) ** 6
    classifier = KnnClassifier(
        vectors[:3000], labels[:3000], np.arange(3000), labels.mean(), k=9
    )
    scores = classifier.judge(vectors[3000:]).scores
    true_labels = labels[3000:]
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (scores >= bin_start) & (scores < bin_start + 0.25)
        assert scores[in_bin].mean() == pytest.approx(
            true_labels[in_bin].mean(), abs=0.1
        )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 60 + n)} {generate_toxic_text(n, (2 + n // 50) * (n % 5 == 0))}"
        for n in range(300)
    ]
    texts += [f"{texts[0]} copy{n}" for n in range(150)] + [None, "", texts[1]]
    doc_ids = [*range(452), 1]
    labels = [(n, int(n % 5 == 0 or 300 <= n < 450)) for n in range(450)]
    labels += [(450, 0), (451, None), (None, 1), (9999, 1), (5, 0), (1, 0)]
    docs_df = with_clashing_columns(documents(spark, texts, doc_ids))
    return toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=400
    )


def test_large_near_duplicate_cluster_adds_no_spurious_terms(model):
    assert sorted(model.vocabulary.to_pylist()) == ["grumb*", "snarv*"]


def test_unseen_texts_are_scored_in_full_with_explanations(spark, model):
    clean_texts = [None, "", "?!", generate_text(1000, 80), generate_text(1001, 50_000)]
    toxic_texts = [
        generate_toxic_text(1, 3),
        f"{generate_text(1002, 50_000)} {generate_toxic_text(2, 6)}",
        f"{generate_text(7, 90)} snarvz grumbz",
    ]
    docs_df = with_clashing_columns(
        documents(
            spark, [*clean_texts, *toxic_texts, toxic_texts[2]], [*range(7), None, None]
        )
    )
    scored = toxicity.score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.5 for row in scored] == [False] * 5 + [True] * 4
    assert all(0 < row.score < 1 for row in scored)
    assert scored[0].neighbours == scored[0].terms == [] and scored[-1] == scored[-2]
    assert sorted(scored[-1].terms) == ["grumb*", "snarv*"]
    assert all(
        neighbour.toxic == 1 and neighbour.cosine > 0.9
        for neighbour in scored[-1].neighbours
    )

    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == list(
        enumerate(clean_texts)
    )


def test_model_fitted_on_empty_data_flags_nothing_as_toxic(spark):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    docs_df = documents(spark, ["grumba", None])
    empty_model = toxicity.fit_toxicity(documents(spark, []), empty_labels_df)
    scores = [
        row.score for row in toxicity.score_toxicity(docs_df, empty_model).collect()
    ]
    assert scores == pytest.approx([0.1, 0.1])
    assert toxicity.score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_held_out_accuracy_and_recall_meet_thresholds(spark, medium_tables):
    labels_df = queries.read_corpus(spark, medium_tables, "labels")
    scores_df = queries.toxicity_scores(spark, medium_tables).where("held_out")
    predictions = (
        scores_df.join(labels_df, "doc_id").select("predicted", "toxic").toPandas()
    )
    assert (predictions.predicted == predictions.toxic).mean() >= 0.97
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.8
