"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a table with one row per block of vectors, so it can be persisted and reused. Each
task holds one index block and one query block, both of bounded size, and returns ``k`` rows
per query. Neither side is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.bit_slices import BitSlicedIndex, pack_bits
from lossrun.llm.vectors import as_matrix, is_valid_vector
from lossrun.session import shuffle_partitions
from lossrun.sources.scratch import materialize

# These sizes bound task memory and are tuned for cache locality; they do not affect results.
BLOCK_ROWS = 16_384
WORDS_PER_BATCH = 1024
SEARCH_GROUPS_PER_CORE = 2
# The inner product of two vectors with squared norms below this limit fits in a long.
MAX_SQUARED_NORM = 2.0**62

_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantising each ``embedding`` component to ``floor(scale * x)``.

    Drops rows with a null id or vector, a null or non-finite component, or a quantised norm of
    2**31 or more, which could overflow a score. Other columns are ignored.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        F.isnotnull("vec_id")
        & is_valid_vector(scaled)
        & (squared_norm < MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return embeddings.filter(is_valid).select(F.col("vec_id").cast("long"), vector)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index the quantised vectors. Each block holds vectors of the same dimension, sorted by id."""
    schema = (
        "block long, length int, ids binary, floors binary, slices binary, depth int"
    )
    vector_blocks, _ = _assign_blocks(vectors, block_rows)
    return vector_blocks.groupBy("block", "length").applyInArrow(_index_block, schema)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each quantised query's top ``k`` matches.

    Candidates are all indexed vectors of the query's dimension, except those with its ``vec_id``.
    They are ranked by inner product, with ties going to the smaller id; if there are fewer than
    ``k``, all are returned. Duplicate candidates are ranked separately, while queries are
    deduplicated. The result is empty if there are no queries or no candidates.
    """
    index = materialize(index.withColumn("block", F.monotonically_increasing_id()))
    n_partitions = shuffle_partitions(index.sparkSession)
    # For a small index, split the queries into more blocks to use the whole cluster.
    min_groups = (
        SEARCH_GROUPS_PER_CORE * index.sparkSession.sparkContext.defaultParallelism
    )
    min_query_blocks = math.ceil(min_groups / max(index.count(), 1))
    query_blocks, n_query_blocks = _assign_blocks(
        queries.select("vec_id", "vector").distinct(), block_rows, min_query_blocks
    )

    replicated_index = index.withColumn(
        "turn", F.expr(f"explode(sequence(0L, {n_query_blocks - 1}))")
    )
    block_pairs = replicated_index.selectExpr("length", "turn", "block AS index_block")
    replicated_queries = query_blocks.withColumnRenamed("block", "turn").join(
        block_pairs, ["length", "turn"]
    )
    left = replicated_index.repartition(n_partitions, "block", "turn").groupBy(
        "block", "turn"
    )
    right = replicated_queries.repartition(n_partitions, "index_block", "turn").groupBy(
        "index_block", "turn"
    )
    hits = left.cogroup(right).applyInArrow(
        lambda a, b: _search_block(a, b, k), _HIT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_rows: int, min_blocks: int = 1
) -> tuple[DataFrame, int]:
    n_blocks = max(math.ceil(vectors.count() / block_rows), min_blocks, 1)
    block = F.pmod(_row_hash(), F.lit(n_blocks)).alias("block")
    columns = [block, F.size("vector").alias("length"), _row_hash().alias("row_hash")]
    return vectors.select("vec_id", "vector", *columns), n_blocks


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "vector")


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    floors, slices = BitSlicedIndex.build(as_matrix(rows["vector"]))
    return pa.table(
        {
            "block": rows["block"][:1],
            "length": rows["length"][:1],
            "ids": [rows["vec_id"].to_numpy().tobytes()],
            "floors": [floors.tobytes()],
            "slices": [slices.tobytes()],
            "depth": pa.array([len(slices)], pa.int32()),
        }
    )


def _search_block(index_table: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    [block] = index_table.to_pylist()
    ids, floors = (np.frombuffer(block[name], np.int64) for name in ("ids", "floors"))
    n_words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(block["slices"], np.uint64).reshape(
        block["depth"], len(floors), n_words
    )
    index = BitSlicedIndex(floors, slices)
    hits = [np.zeros((3, 0), np.int64)]
    batch_size = max(WORDS_PER_BATCH // n_words, 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        candidate_mask = pack_bits(batch["vec_id"].to_numpy()[:, None] != ids)
        query_idx, row_idx, batch_scores = index.top(
            as_matrix(batch["vector"]), candidate_mask, k
        )
        hits.append(np.stack([query_idx + start, ids[row_idx], batch_scores]))
    query_idx, vec_ids, scores = np.concatenate(hits, axis=1)
    query_keys = queries.select(["vec_id", "row_hash"]).take(query_idx)
    names = ["query_id", "query_hash", "vec_id", "score"]
    return pa.table([*query_keys.columns, vec_ids, scores], names)
