"""A keyed permutation of mixed-radix strings, implemented with built-in Spark functions.

This is an alternating Feistel network with symbol-wise addition, as in the FFX mode (Bellare,
Rogaway and Spies, 2010). The two halves are the even and the odd positions, and the round function
is keyed SHA-256. Each symbol stays below its own radix, so no cycle walking is needed.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply the keyed permutation to an array of ``symbols``, or invert it if ``inverse`` is set.

    Each ``tweak`` selects an independent permutation under the same key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_hash = F.lit(hashlib.sha256(key.encode()).hexdigest())
    round_nums = list(range(ROUNDS))[:: -1 if inverse else 1]

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_num % 2).cast(
            "array<string>"
        )
        digest = F.sha2(
            F.concat_ws("|", key_hash, round_num, F.size(state), fixed_half, tweak), 256
        )

        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            offset = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 15), 16, 10
            )
            shifted = F.pmod(
                symbol + offset.cast("long") * (-1 if inverse else 1), F.get(radices, i)
            )
            return F.when(i % 2 == round_num % 2, shifted.cast("int")).otherwise(symbol)

        # The one-element array makes Spark compute the digest once instead of once per symbol.
        return F.transform(
            F.array(digest),
            lambda seed: F.transform(state, lambda x, i: shift_symbol(seed, x, i)),
        )[0]

    return F.aggregate(F.lit(round_nums), symbols.cast("array<int>"), apply_round)
