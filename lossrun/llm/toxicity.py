"""k-NN toxicity scoring against labelled examples, using exact TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours match on topic rather than tone. The vocabulary is
therefore learnt: words and stems that indicate toxicity, plus one catch-all term for all words.
Training examples are a bounded sample of the labelled documents. Document frequencies are computed
over the whole corpus, texts are never truncated, and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.arrays import (
    as_lists,
    split_batches_by_bytes,
    list_lengths,
    parent_indices,
)
from lossrun.llm.neighbour_vote import KnnClassifier, tfidf_vectors
from lossrun.llm.shingles import hash_shingles
from lossrun.llm.terms import (
    TermCounts,
    select_discriminative_terms,
    count_terms,
    evidence,
)
from lossrun.scale.ordering import first_per_key
from lossrun.scale.sampling import bounded_sample
from lossrun.sources.scratch import materialize

MAX_EXAMPLES = 10_000
MAX_TERMS = 256
CANDIDATES_PER_TERM = 16
NUM_NEIGHBOURS = 9
MAX_EVIDENCE_ITEMS = 3
BATCH_BYTES = 2 * 2**20

_PREDICTION_SCHEMA = (
    "struct<score: double, terms: array<string>, "
    "neighbours: array<struct<doc_id: long, cosine: double, toxic: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted vocabulary, its IDF weights and a k-NN classifier over the training examples."""

    vocabulary: pa.Array
    idf: np.ndarray
    vote: KnnClassifier

    def verdict(self, text: Column) -> Column:
        """Return a struct of the toxicity score, matched terms and nearest training examples."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], BATCH_BYTES
            )
            return pa.concat_arrays([self._judge(batch["text"]) for batch in batches])

        return predict_toxicity(text.cast("string"))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        counts, _ = count_terms(texts, self.vocabulary)
        scores, indices, cosines = self.vote.judge(tfidf_vectors(counts, self.idf))
        mask = (indices >= 0) & (np.arange(indices.shape[1]) < MAX_EVIDENCE_ITEMS)
        fields = [
            self.vote.ids[indices[mask]],
            cosines[mask],
            self.vote.shares[indices[mask]],
        ]
        neighbours = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
        terms_per_text = np.bincount(counts.texts, minlength=len(texts))
        terms = as_lists(self.vocabulary.take(counts.terms), terms_per_text)
        predictions = [scores, terms, as_lists(neighbours, mask.sum(axis=1))]
        return pa.StructArray.from_arrays(predictions, ["score", "terms", "neighbours"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model from ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels for a subset.

    Samples at most ``max_examples`` labelled documents, with up to half of that limit toxic, and
    removes near-duplicates. Together with ``max_terms``, this bounds the model size. Null labels,
    null ids and labels without a matching document are ignored; conflicting labels resolve to
    toxic. Unless both classes have examples, every text gets the smoothed toxic prior as its score.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    examples, prior = _sample_examples(texts, labels, max_examples)
    candidates = _select_candidate_terms(examples, CANDIDATES_PER_TERM * max_terms)
    counts, is_toxic, _ = _collect_counts(examples, candidates)
    selected = select_discriminative_terms(
        counts, candidates.to_pylist(), is_toxic, max_terms
    )
    vocabulary = candidates.take(pa.array(selected, pa.int64()))

    idf = _compute_idf(texts, vocabulary)
    counts, is_toxic, ids = _collect_counts(examples, vocabulary)
    classifier = KnnClassifier(
        tfidf_vectors(counts, idf), is_toxic, ids, prior, num_neighbours
    )
    return ToxicityModel(vocabulary, idf, classifier)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, terms, neighbours)`` for each row, scored on ``text`` alone.

    ``score`` is the probability of the toxic label. ``terms`` lists the vocabulary terms found in
    the text. ``neighbours`` lists the nearest examples, each with its ``cosine`` similarity and the
    ``toxic`` fraction among identical examples. Null or blank text has no neighbours and is scored
    as having no toxic votes. Long texts are not truncated, duplicate rows get the same score, and
    neighbour ties are broken deterministically. Other columns are ignored, and empty input returns
    no rows.
    """
    scored = documents.select("doc_id", model.verdict(F.col("text")).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return documents.filter(model.verdict(F.col("text"))["score"] < threshold)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, float]:
    """Return a materialized ``(doc_id, text, toxic)`` sample and the pre-sampling toxic prior."""
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "boolean(toxic) AS toxic"
    ).dropna()
    deduped = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched = materialize(
        deduped.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    [(n_toxic, n_clean)] = matched.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).collect()
    toxic_limit = min(n_toxic, limit // 2)
    sampled = bounded_sample(
        matched.filter("toxic"), "doc_id", toxic_limit, n_toxic
    ).union(
        bounded_sample(
            matched.filter("NOT toxic"), "doc_id", limit - toxic_limit, n_clean
        )
    )

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            hashes, counts = hash_shingles(batch["text"], width=5)
            min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
            np.minimum.at(min_hashes, parent_indices(counts), hashes.view(np.int64))
            yield batch.append_column("min_hash", pa.array(min_hashes))

    schema = "doc_id long, text string, toxic boolean, min_hash long"
    hashed = texts.join(F.broadcast(sampled), "doc_id").mapInArrow(add_min_hash, schema)
    unique_docs = first_per_key(hashed, ["doc_id"], ["text"])
    examples = first_per_key(unique_docs, ["toxic", "min_hash"], ["doc_id"]).drop(
        "min_hash"
    )
    return materialize(examples), (n_toxic + 1) / (n_toxic + n_clean + 10)


def _select_candidate_terms(examples: DataFrame, limit: int) -> pa.Array:
    """Return the terms most associated with toxicity, breaking ties by specificity."""
    [(n_toxic, n_clean)] = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).collect()

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            counts, vocabulary = count_terms(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[counts.texts]
            toxic_hits, clean_hits = (
                np.bincount(
                    counts.terms, counts.featured() * mask, len(vocabulary)
                ).astype(float)
                for mask in (is_toxic, ~is_toxic)
            )
            stats = pa.record_batch(
                {"term": vocabulary, "hits": toxic_hits, "others": clean_hits}
            )
            yield stats.filter(toxic_hits + clean_hits > 0)

    @F.arrow_udf("double")
    def score_terms(toxic_hits: pa.Array, clean_hits: pa.Array) -> pa.Array:
        return pa.array(
            evidence(toxic_hits.to_numpy(), clean_hits.to_numpy(), n_toxic, n_clean)
        )

    ranked = (
        examples.mapInArrow(count_by_class, "term string, hits double, others double")
        .filter(F.length("term") <= 64)
        .groupBy("term")
        .agg(
            F.expr("round(sum(hits), 6) AS hits"),
            F.expr("round(sum(others), 6) AS others"),
        )
        .filter("hits > 1")
        .select("term", score_terms("hits", "others").alias("evidence"))
        .orderBy(
            F.desc("evidence"), F.col("term").endswith("*"), -F.length("term"), "term"
        )
    )
    return pa.array([term for term, _ in ranked.limit(limit).collect()], pa.string())


def _collect_counts(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[TermCounts, np.ndarray, np.ndarray]:
    """Collect the examples' term counts, labels and ids to the driver, sorted by id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            freqs, _ = count_terms(batch["text"], vocabulary)
            lengths = np.bincount(freqs.texts, minlength=len(batch))
            columns = [
                as_lists(freqs.terms, lengths),
                as_lists(freqs.counts, lengths),
                freqs.words,
            ]
            names = ["doc_id", "toxic", "terms", "counts", "words"]
            yield pa.record_batch([batch["doc_id"], batch["toxic"], *columns], names)

    schema = (
        "doc_id long, toxic boolean, terms array<long>, counts array<long>, words long"
    )
    table = examples.mapInArrow(count_partition, schema).toArrow().sort_by("doc_id")
    terms = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    flat = (
        terms.flatten().to_numpy(),
        counts.flatten().to_numpy(),
        table["words"].to_numpy(),
    )
    labels = table["toxic"].to_numpy()
    ids = table["doc_id"].to_numpy()
    return TermCounts(parent_indices(list_lengths(terms)), *flat), labels, ids


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over the corpus. An extra last slot holds the total document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            counts, _ = count_terms(batch["text"], vocabulary)
            totals += np.append(
                np.bincount(counts.terms, minlength=len(vocabulary)), len(batch)
            )
        yield pa.record_batch({"term": np.arange(len(totals)), "documents": totals})

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    doc_freqs = dict(partial_counts.groupBy("term").sum("documents").collect())
    totals = np.array([doc_freqs.get(term, 0) for term in range(len(vocabulary) + 1)])
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))
