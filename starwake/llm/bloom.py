"""A blocked Bloom filter built with DataFrame functions, to prefilter one side of an exact join.

The filter is a table of blocks, built by an aggregation and probed with a broadcast join. Its size
is capped regardless of the number of members.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A block is four 64-bit words, and a member sets one bit in each. At this load the false positive
# rate is about 1 in 250. It rises once the filter reaches MAX_BLOCKS (32 MB), but the exact join
# still removes all false positives.
MEMBERS_PER_BLOCK = 16
MAX_BLOCKS = 1_000_000
_WORDS = [f"_word_{i}" for i in range(4)]


def apply_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str], max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Keep all rows whose keys are in the materialized ``members``, plus some false positives."""
    num_blocks = min(members.count() // MEMBERS_PER_BLOCK + 1, max_blocks)
    key_hash = xxhash64(*keys)
    block_id = pmod(shiftright(key_hash, 6 * len(_WORDS)), lit(num_blocks)).alias(
        "_block"
    )
    bits = {
        word: shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORDS)
    }
    one = lit(1).cast("long")
    bloom_filter = members.groupBy(block_id).agg(
        *(
            bit_or(call_function("shiftleft", one, bit)).alias(w)
            for w, bit in bits.items()
        )
    )
    all_bits_set = reduce(and_, (bit_get(word, bit) == 1 for word, bit in bits.items()))
    probed = df.select("*", block_id).join(broadcast(bloom_filter), "_block")
    return probed.filter(all_bits_set).select(df.columns)
