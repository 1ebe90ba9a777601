"""Small test corpora and brute-force reference implementations. All data is synthetic."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row",
    "size",
    "node",
    "group",
    "block",
    "rank",
    "length",
    "start",
    "score",
    "copies",
    "target",
    "vector",
    "fingerprint",
    "component_id",
    "payload",
    "content",
    "original",
    "found",
    "identity",
    "toxic",
    "licenses",
    "_salt",
    "_filter_word",
    "a.b",
    "with space",
)


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}x" for _ in range(num_words))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_nulls_last(tuple(row) for row in df.select(*columns or "*").collect())


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def brute_force_components(
    ids: Sequence, are_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's ``(degree, min id in its connected component)`` from all index pairs."""
    degrees = [0] * len(ids)
    components = [{i} for i in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if are_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    non_null_ids = (
        [ids[i] for i in members if ids[i] is not None] for members in components
    )
    return [
        (degree, min(member_ids, default=None))
        for degree, member_ids in zip(degrees, non_null_ids)
    ]


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
