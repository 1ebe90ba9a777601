"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. Each result is checkpointed to Parquet and read back,
so losing an executor never requires recomputing more than part of one stage.

All stages except the last preserve their input columns, including extra columns of any name.
Every stage processes texts without truncation and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm import jaccard_join, mixing, packing, pii, queries, toxicity
from lossrun.session import build_session
from lossrun.sources.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5.

    The score depends only on the text, so duplicate rows score alike. Null text is treated as empty.
    """
    model = toxicity.fit_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps one row with the smallest id (nulls last), even if that row is duplicated. Null
    and blank texts are never treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and adjust ``n_chars`` by the change in text length.

    No rows are dropped, identical rows stay identical, and null and empty texts are unchanged.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0))
    with_length_offset = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    pseudonymised = pii.pseudonymise(
        with_length_offset, queries.get_pseudonym_key(spark), report=False
    )
    return pseudonymised.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source has its target share of words.

    Null is a separate source, null text has zero words, and duplicate rows are sampled individually.
    """
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2,048-token sequence.

    Every row is a separate document, including duplicates. Null or empty text yields only the
    end-of-document token. Chunks of equal length are placed in id order.
    """
    return packing.pack_documents(
        docs, queries.get_tokenizer_path(), queries.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a subdirectory named after its stage.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = (
        OutputFolder(spark, output_dir)
        if output_dir
        else OutputFolder.fresh(spark, "corpus")
    )
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data, options.output)
