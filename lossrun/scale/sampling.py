"""Deterministic sampling by hashing a unique key, so reruns and task retries get the same rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.session import shuffle_partitions

SAMPLES_PER_TASK = 80
MAX_BALANCED_TASKS = 25_000


def uniform_hash(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(*keys) / 2.0**64 + 0.5


def oversampling_fraction(size: int, row_count: int) -> float:
    """Return a sampling fraction that yields at least ``size`` rows with very high probability."""
    return (size + 6 * math.sqrt(size) + 10) / max(row_count, 1)


def bounded_sample(
    df: DataFrame, key: Column | str, size: int, row_count: int
) -> DataFrame:
    """Return a uniform sample of at most ``size`` rows, or all rows if there are fewer.

    Prefiltering limits the total input of the final top-k to roughly ``size`` rows, regardless
    of the number of partitions.
    """
    key_hash = uniform_hash(key)
    return (
        df.filter(key_hash <= oversampling_fraction(size, row_count))
        .orderBy(key_hash)
        .limit(size)
    )


def sample_for_partitioning(df: DataFrame, key: Column | str) -> DataFrame:
    """Sample ``df`` to plan balanced partitions. Materialize the result to reuse it across steps."""
    size = SAMPLES_PER_TASK * min(
        shuffle_partitions(df.sparkSession), MAX_BALANCED_TASKS
    )
    return bounded_sample(df, key, size, df.count())
