"""Bloom filter on join keys, used to drop non-matching rows before a shuffle.

The filter is a table of 64-bit words. Each key sets a few bits in one word, so testing a row takes
one broadcast lookup. Only nonzero words are stored, at most ``NUM_WORDS`` regardless of key count.
The false positive rate rises as the filter fills, but there are no false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. The false positive rate is about 1% with ten million keys.
NUM_WORDS = 2**21
BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter built from ``keys``, using all of its columns as a composite key."""

    def __init__(self, keys: DataFrame, words: int = NUM_WORDS):
        self._key = [F.col(field.name).cast(field.dataType) for field in keys.schema]
        self._word, self._bits = _hash_to_word_and_mask(self._key, words)
        by_word = keys.groupBy(self._word.alias("_filter_word"))
        self._words = F.broadcast(
            by_word.agg(F.bit_or(self._bits).alias("_filter_bits"))
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` with a matching key, plus any false positives."""
        return df.join(self._words, self._passes(), "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that the filter rejects, which are guaranteed not to match."""
        return df.join(self._words, self._passes(), "left_anti")

    def _passes(self) -> Column:
        all_bits_set = F.col("_filter_bits").bitwiseAND(self._bits) == self._bits
        return (F.col("_filter_word") == self._word) & all_bits_set


def _hash_to_word_and_mask(
    key_columns: Sequence[Column], words: int
) -> tuple[Column, Column]:
    digest = F.xxhash64(*key_columns)
    # Shifting a long uses only the lowest six bits of the shift amount.
    shifts = (
        F.shiftrightunsigned(digest, 58 - 6 * i).cast("int")
        for i in range(BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod(digest, F.lit(words)), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )
