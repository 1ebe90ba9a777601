"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split only where it fills a whole sequence. Bin packing runs on the histogram of chunk
lengths, which has at most ``capacity`` entries regardless of corpus size. Each chunk's position is
then derived from its rank, so the result does not depend on the partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.arrays import (
    as_binaries,
    split_batches_by_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from lossrun.llm.tokens import TextEncoder
from lossrun.scale.ordering import with_row_number
from lossrun.sources.scratch import materialize

CAPACITY = 2048
BATCH_BYTES = 4 * 2**20
CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``counts[length]`` chunks of each length."""

    counts: dict[int, int]
    repeats: int


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Run ``chunk_documents`` and assign each chunk a ``sequence_id`` and an ``offset``."""
    return assign_chunks_to_sequences(
        chunk_documents(documents, tokenizer_file, end_id, capacity), capacity
    )


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text gives only ``end_id``.
    Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<i4", copy=False
            )
            yield _build_chunk_batch(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(chunk_batches, CHUNK_SCHEMA)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add gapless, zero-based ``sequence_id`` and ``offset`` to chunks of 1 to ``capacity`` tokens.

    Chunks of equal ``length`` are assigned in ``doc_id`` and ``start`` order, and duplicates each
    get their own position. Existing ``sequence_id`` and ``offset`` columns are replaced; all others
    are preserved. Empty input returns no rows.
    """
    sort_columns = ["length", "doc_id", "start", "content", "serial"]
    wrapped = chunks.select("length", "doc_id", "start", F.struct("*").alias("piece"))
    tie_breakers = {
        "content": F.xxhash64("piece"),
        "serial": F.monotonically_increasing_id(),
    }
    materialized = materialize(wrapped.withColumns(tie_breakers))
    # Materialize the keys separately so the planning and ranking passes do not read the token ids.
    sort_keys = materialize(materialized.select(*sort_columns))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(sort_keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} ids")

    position = _rank_to_position(F.col("rank") - 1, plan_sequences(histogram, capacity))
    positions = with_row_number(sort_keys, sort_columns, "rank").select(
        "serial", position.alias("place")
    )
    chunk = F.col("piece").dropFields("sequence_id", "offset")
    return (
        materialized.withColumn("piece", chunk)
        .join(positions, "serial")
        .select("piece.*", "place.*")
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``length`` and chunk ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", offsets, padded.alias("ids"))


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns greedily, minimising the unused capacity of each sequence.

    Each starts with the longest remaining chunk (Fleszar and Hindi, 2002). A pattern repeats while
    enough chunks remain, so the plan size scales with ``capacity`` rather than corpus size.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        counts = find_best_fill(remaining, capacity - longest)
        remaining[longest] += 1
        counts[longest] += 1
        repeats = min(remaining[length] // count for length, count in counts.items())
        patterns.append(
            PackingPattern(dict(sorted(counts.items(), reverse=True)), repeats)
        )
        for length, count in counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_best_fill(available: Mapping[int, int], free_capacity: int) -> Counter:
    """Return the chunk counts by length that best fill ``free_capacity`` without exceeding it.

    Solves subset sum with a bitset: bit ``s`` of ``reachable`` is set if some chunks sum to ``s``.
    Earlier lengths are preferred, and the search stops at the first exact fit.
    """
    reachable = 1
    capacity_mask = (2 << free_capacity) - 1
    steps = []
    for length, count in available.items():
        usable_count = min(count, free_capacity // length)
        group_size = 1
        while usable_count:
            # Binary decomposition: groups of 1, 2, 4, ... chunks can sum to any count.
            group_size = min(group_size, usable_count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            usable_count = usable_count - group_size
            group_size = 2 * group_size
        if reachable >> free_capacity:
            break

    total = reachable.bit_length() - 1
    counts = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            counts[length] += group_size
            total -= length * group_size
    return counts


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = parent_indices(chunk_counts)
    starts = ranges(0, chunk_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": as_binaries(ids, lengths_to_offsets(lengths)),
        }
    )


def _rank_to_position(rank: Column, patterns: list[PackingPattern]) -> Column:
    """Map a chunk's zero-based rank to its ``sequence_id`` and ``offset``.

    Chunks are ranked by length, so each (length, pattern) pair covers a contiguous run of ranks.
    """
    runs, first_sequence = [], 0
    for counts, repeats in patterns:
        offset = 0
        for length, count in counts.items():
            runs.append((length, first_sequence, offset, count, count * repeats))
            offset += length * count
        first_sequence += repeats
    lengths, sequences, offsets, counts, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = lengths_to_offsets(run_sizes)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_positions(ranks: pa.Array) -> pa.Array:
        run = first_ranks.searchsorted(ranks, side="right") - 1
        repeat, slot = np.divmod(ranks.to_numpy() - first_ranks[run], counts[run])
        positions = [sequences[run] + repeat, offsets[run] + slot * lengths[run]]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    return lookup_positions(rank)
