"""Queries that run each corpus operator with production parameters on Parquet tables.

The data directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as
``<name>.parquet``.
"""

import logging
import os
import string
from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.functions.dates import DEFAULT_AS_OF
from lossrun.llm import (
    embedding_dedup,
    html_extraction,
    jaccard_join,
    licenses,
    mixing,
    packing,
    pii,
    toxicity,
    vector_search,
    warc,
)
from lossrun.sources.scratch import materialize, scratch_folder
from lossrun.sources.tables import table_path

log = logging.getLogger(__name__)

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
KEY_SETTING = "spark.lossrun.pseudonym.secret"
# Default key for trying out the queries. It is public, so its pseudonyms offer no protection.
TRIAL_KEY = "trial key"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    documents = read_corpus(spark, data_dir, "documents")
    chunks = packing.chunk_documents(documents, get_tokenizer_path(), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences."""
    return licenses.scan_licenses(read_corpus(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.cluster_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), 0.98
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    documents = read_corpus(spark, data_dir, "documents")
    return jaccard_join.cluster_near_duplicates(documents, width=3, threshold=0.9)


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the list of pseudonyms."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymise(documents, get_pseudonym_key(spark))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.fit_labeller(pages)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    documents = read_corpus(spark, data_dir, "documents")
    return mixing.plan_mix(documents, SOURCE_WEIGHTS, keep=["doc_id"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as WARC files to a new shared scratch directory and read their records back."""
    archive_dir = scratch_folder(spark, "archives")
    captured_at = datetime.combine(DEFAULT_AS_OF, time(tzinfo=UTC))
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir, captured_at)
    body = F.struct(
        F.length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")
    )
    records = warc.read_archives(spark, archive_dir).select(
        "page_id", "record_id", "record_type", "refers_to", body.alias("body")
    )
    resolved_body = F.coalesce("original.body", "body")
    return warc.resolve_revisits(materialize(records), "page_id", "body").select(
        "page_id",
        resolved_body["bytes"].alias("payload_bytes"),
        _hex_to_base32(resolved_body["sha1"]).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    documents = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id", _is_held_out(), "score", predicted, "terms", "neighbours"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for every fiftieth vector."""
    vectors = materialize(
        vector_search.quantise(read_corpus(spark, data_dir, "embeddings"))
    )
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.filter("vec_id % 50 = 0"), k=5)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 80% training split of the labels; the rest are held out for evaluation."""
    return read_corpus(spark, data_dir, "labels").filter(~_is_held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, falling back to ``TRIAL_KEY`` with a warning."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "%s is not set, so anybody can reverse these pseudonyms", KEY_SETTING
        )
    return key


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, ten hex digits to eight base32 at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    base32hex_alphabet = string.digits + string.ascii_uppercase[:22]
    return F.translate(
        F.concat(*groups), base32hex_alphabet, string.ascii_uppercase + "234567"
    )
