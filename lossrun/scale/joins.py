"""Skew-resistant many-to-one joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which rules out dimensions aggregated on the fly. Hot keys are therefore detected by sampling and
salted. Other keys are joined as usual, without replicating their dimension rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.scale.bloom import BloomFilter
from lossrun.scale.sampling import SAMPLES_PER_TASK, sample_for_partitioning
from lossrun.sources.scratch import try_as_literal_table, materialize

# A key is hot when its row count exceeds one slice, defined as half the average rows per task.
SAMPLES_PER_SLICE = SAMPLES_PER_TASK // 2
# Salt buckets are hash-partitioned, so keep them small enough that collisions do not cause skew.
SALTS_PER_SLICE = 5


def salted_lookup_join(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spread_by: Column | str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Left-join each dimension on its unique or nearly unique join key, salting hot keys.

    ``spread_by`` identifies a row and determines its salt, so task retries are deterministic.
    If ``df`` is expensive to compute, pass a ``sample`` taken with ``sample_for_partitioning``
    from a table with the same keys.
    """
    sample = sample_for_partitioning(df, spread_by) if sample is None else sample
    for key, hot_keys in _estimate_hot_key_salts(sample, list(dimensions)).items():
        if not hot_keys:
            df = df.join(dimensions[key], key, "left")
            continue
        num_salts = _salt_count(key, hot_keys)
        replicated = dimensions[key].withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        df = salted.join(replicated, [key, "_salt"], "left").drop("_salt")
    return df


def adaptive_lookup_join(
    df: DataFrame, key: str, dimension: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Left-join a dimension, broadcasting it if small and otherwise salting batch input."""
    if (literal_table := try_as_literal_table(dimension)) is not None:
        return df.join(F.broadcast(literal_table), key, "left")
    if df.isStreaming:
        # Streams cannot be sampled in advance; the micro-batch size limits skew instead.
        return df.join(dimension, key, "left")
    return salted_lookup_join(df, {key: dimension}, spread_by)


def prefiltered_lookup_join(
    batch: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: Column | str
) -> DataFrame:
    """Run ``salted_lookup_join`` on a small batch, pruning large dimensions before the shuffle."""
    batch = materialize(batch)
    pruned = {
        key: BloomFilter(batch.select(key)).possible(df)
        for key, df in dimensions.items()
    }
    return salted_lookup_join(batch, pruned, spread_by)


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to ``keys`` on all columns of ``keys``.

    A Bloom filter prunes the table during the scan, so only matching rows and a few false
    positives are shuffled.
    """
    return BloomFilter(keys).possible(df).join(keys, keys.columns, "left_semi")


def join_sparse_flags(df: DataFrame, flags: DataFrame, key: str) -> DataFrame:
    """Inner-join ``flags``, a mostly zero table with one row per row of ``df``.

    A Bloom filter limits the shuffle to rows with a flag set or a duplicate key, plus a few false
    positives. All other rows bypass it and are filled with zeros.
    """
    columns = flags.drop(key).columns
    is_flagged = F.exists(F.array(*columns), lambda flag: ~flag.eqNullSafe(0))
    counted = flags.withColumn("_copies", F.count("*").over(Window.partitionBy(key)))
    sparse_flags = materialize(
        counted.dropna(subset=key).filter(is_flagged | (F.col("_copies") > 1))
    )
    bloom = BloomFilter(sparse_flags.select(key))
    non_null = df.dropna(subset=key)
    flag_exprs = (
        F.when(F.isnull("_copies"), 0).otherwise(F.col(c)).alias(c) for c in columns
    )
    joined = (
        bloom.possible(non_null)
        .join(sparse_flags, key, "left")
        .select(*df.columns, *flag_exprs)
    )
    return joined.unionByName(
        bloom.impossible(non_null).withColumns(dict.fromkeys(columns, F.lit(0)))
    )


def find_hot_key_hashes(df: DataFrame, keys: list[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot value in any of the ``keys`` columns."""
    with_ids = df.select(*keys, F.monotonically_increasing_id().alias("_row"))
    salts_by_column = _estimate_hot_key_salts(
        sample_for_partitioning(with_ids, "_row"), keys
    )
    return [key_hash for hashes in salts_by_column.values() for key_hash in hashes]


def _estimate_hot_key_salts(
    sample: DataFrame, keys: list[str]
) -> dict[str, dict[int, int]]:
    """Map hot key hashes (at most two per task) to their salt counts for each key column."""
    hot_keys = (
        sample.select(
            F.posexplode(F.array(*map(F.xxhash64, keys))).alias("position", "hash")
        )
        .groupBy("position", "hash")
        .agg(F.ceil(F.count("*") * SALTS_PER_SLICE / SAMPLES_PER_SLICE).alias("salts"))
        .filter(F.col("salts") > SALTS_PER_SLICE)
    )
    salts_by_column = {key: {} for key in keys}
    for position, key_hash, num_salts in hot_keys.orderBy(
        F.desc("salts"), "hash"
    ).collect():
        salts_by_column[keys[position]][key_hash] = num_salts
    return salts_by_column


def _salt_count(key: str, hot_keys: Mapping[int, int]) -> Column:
    hashes, salt_counts = (
        ", ".join(map(str, values)) for values in (hot_keys, hot_keys.values())
    )
    salt_count_map = f"map_from_arrays(array({hashes}), array({salt_counts}))"
    return F.expr(
        f"if(xxhash64({key}) IN ({hashes}), {salt_count_map}[xxhash64({key})], 1)"
    )
