"""Mix sources to target weights using cube-method balanced sampling of whole documents.

If a source must supply 1.3 times its word count, each document is included once, and a second time
with probability 0.3. Sampling is balanced so that both word and document counts match their
expected totals. Each source is partitioned into bounded groups that run the flight phase in
parallel. The few documents left undecided form the next level's groups, until one group per source
remains for the landing phase (Chauvet, 2009).
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.cube import run_flight_phase, run_landing_phase
from lossrun.scale.joins import salted_lookup_join, adaptive_lookup_join
from lossrun.scale.ordering import first_per_key, number_and_store, with_row_number
from lossrun.session import shuffle_partitions
from lossrun.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GROUP_SIZE = 1024
# Each group leaves 1 / LEVEL_FACTOR of the group size undecided for the next level.
LEVEL_FACTOR = 64


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mix(
    documents_df: DataFrame,
    weights: Sequence[float],
    max_repeats: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in a mix the same size as the corpus.

    ``weights`` are assigned round-robin to sources in code point order, nulls last. Each ``target``
    is capped at ``max_repeats`` times ``source_size``, and the excess is redistributed to the other
    sources by weight. ``taken`` is ``copies`` times the document's ``size`` in words. These five
    columns are appended to those in ``keep``, replacing any with the same name.

    Null text has size 0, and a source of size 0 has target 0 and no copies. Every row is a separate
    sampling unit, including duplicates and rows with a null id. Ties in size are broken by a hash,
    so the sample depends only on the rows and ``seed``. Documents are never split or truncated,
    and empty input returns no rows.
    """
    if not weights or min(weights) <= 0 or max_repeats < 1 or group_size < 4:
        raise ValueError(
            "weights must be positive, max_repeats at least 1 and group_size 4"
        )
    units_df = materialize(
        documents_df.select(
            F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias(
                "source"
            ),
            word_count("text").alias("size"),
            F.xxhash64("doc_id", "text", F.lit(seed)).alias("content"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct(*keep).alias("row"),
        )
    )
    targets_df = _compute_source_targets(units_df, weights, max_repeats)
    # Consecutive row numbers split a source evenly into groups, even if most rows are duplicates.
    units_df = with_row_number(
        units_df, ["source", "content", "serial"], "ticket"
    ).drop("serial")
    sampling_rate = F.least(
        F.expr("coalesce(try_divide(target, source_size), 0)"), F.lit(max_repeats)
    )
    expected_copies_df = adaptive_lookup_join(
        units_df, "source", targets_df, "ticket"
    ).withColumns(
        {
            "copies": F.floor(sampling_rate),
            "chance": sampling_rate - F.floor(sampling_rate),
        }
    )
    plan_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    plan_columns |= {
        "taken": F.col("copies") * F.col("size"),
        "copies": F.col("copies"),
    }
    row = reduce(
        lambda struct, field: struct.withField(*field),
        plan_columns.items(),
        F.col("row"),
    )
    return (
        _sample_copies(expected_copies_df, group_size)
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(
    documents_df: DataFrame,
    weights: Sequence[float],
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated as many times as ``plan_mix`` specifies.

    Sampling uses only document sizes. The texts are shuffled once, to join them to the plan.
    """
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    join_key = F.struct(
        "doc_id", F.xxhash64("text", F.isnull("text"), metadata_json).alias("hash")
    )
    document_struct = F.struct("*").alias("document")
    keyed_df = documents_df.select(
        "doc_id", "source", "text", join_key.alias("identity"), document_struct
    )
    plan_df = plan_mix(keyed_df, weights, max_repeats, seed, keep=["identity"]).filter(
        "copies > 0"
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    sampled_df = materialize(plan_df.select("identity", "copies", row_id))
    deduplicated_df = first_per_key(
        keyed_df.select("identity", "document"), ["identity"], ["identity"]
    )
    mixed_df = salted_lookup_join(
        sampled_df, {"identity": deduplicated_df}, spread_by="serial"
    )
    return mixed_df.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _compute_source_targets(
    units_df: DataFrame, weights: Sequence[float], max_repeats: int
) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    sizes_df = units_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("open_units")
    )
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("number") - 1) % len(weights)
    )
    sources_df = number_and_store(sizes_df, ["source"], "number").withColumn(
        "weight", weight
    )
    max_words = F.col("source_size") * max_repeats
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        [(total_words, capped_words, uncapped_weight, num_capped)] = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).collect()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(
                F.col("weight") * words_per_weight, max_words.cast("double")
            ).alias("target")
            return sources_df.select("source", "source_size", "open_units", target)
        words_per_weight = (total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sample_copies(units_df: DataFrame, group_size: int) -> DataFrame:
    """Resolve each unit's ``chance`` to 0 or 1, level by level, and add it to ``copies``."""
    max_undecided = max(group_size // LEVEL_FACTOR, 2)

    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("ticket", "ascending")])
        probabilities = group["chance"].to_numpy()
        sizes = group["size"].to_numpy()
        [first_row] = group.select(["content", "ticket", "open_units", "target"])[
            :1
        ].to_pylist()
        rng = np.random.default_rng(
            [first_row["content"] % 2**64, first_row["ticket"] % 2**64]
        )
        if first_row["open_units"] > group_size:
            probabilities = run_flight_phase(probabilities, sizes, rng, max_undecided)
        else:
            probabilities = run_landing_phase(
                probabilities, sizes, rng, first_row["target"]
            )
        return group.set_column(
            group.schema.get_field_index("chance"), "chance", [probabilities]
        )

    decided_dfs = []
    num_partitions = shuffle_partitions(units_df.sparkSession)
    num_groups = F.ceil(F.col("open_units") / group_size)
    while not decided_dfs or not units_df.isEmpty():
        assigned_df = units_df.withColumn("group", F.pmod("ticket", num_groups))
        grouped = assigned_df.repartition(num_partitions, "source", "group").groupBy(
            "source", "group"
        )
        sampled_df = materialize(grouped.applyInArrow(sample_group, assigned_df.schema))
        decided_dfs.append(sampled_df.filter("chance IN (0, 1)"))
        next_level_columns = {
            "open_units": num_groups * max_undecided,
            "ticket": F.xxhash64("ticket"),
        }
        units_df = sampled_df.filter("chance NOT IN (0, 1)").withColumns(
            next_level_columns
        )
    return reduce(DataFrame.union, decided_dfs).withColumn(
        "copies", F.expr("copies + bigint(chance)")
    )
