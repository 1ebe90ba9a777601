"""Split out rows with duplicate keys so that only this small subset needs to be grouped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.scale.bloom import BloomFilter
from lossrun.sources.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, key_columns: Sequence[str], more_than: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and the remaining rows.

    The candidates include every row whose key count exceeds ``more_than``, plus all rows of a few
    false-positive keys. Only hashes are shuffled. ``df`` is re-evaluated for each output, so it
    must be deterministic.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key_columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > more_than)
    )
    bloom = BloomFilter(materialize(duplicate_hashes.select("_hash")))
    return bloom.possible(hashed).drop("_hash"), bloom.impossible(hashed).drop("_hash")
