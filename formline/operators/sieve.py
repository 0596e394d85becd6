"""A Bloom filter over key hashes, used to drop non-matching rows before a join's shuffle.

Each hash sets a few bits of one 64-bit word. The filter is tested in the scan by generated code, at
the cost of one hash and one array access per row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every task gets a copy of the filter, so cap its size at 32 MB.
MAX_BLOOM_WORDS = 4 << 20

_BITS_PER_KEY = 4
# The false positive rate is about 0.5% at the target load and over 50% at the maximum load.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def bloom_might_contain(
    hashes: DataFrame, key_hash: Column, max_words: int = MAX_BLOOM_WORDS
) -> Column:
    """Return a predicate for whether `key_hash` may be in `hashes`, a single column of 64-bit hashes.

    False positives are possible, so an exact check must follow. If the hashes would saturate
    `max_words`, no filter is built and every row passes. `hashes` is read twice, so it should be
    cheap to scan.
    """
    count = hashes.count()
    if not 0 < count <= _MOST_KEYS_PER_WORD * max_words:
        return F.lit(count > 0)
    words = np.zeros(min(count // _KEYS_PER_WORD + 1, max_words), np.int64)
    word_index, mask = _word_index_and_mask(F.col("hash"), len(words))
    by_word = hashes.toDF("hash").groupBy(word_index.alias("place"))
    word_masks = by_word.agg(F.bit_or(mask).alias("bits")).toArrow()
    words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
    # A scalar subquery sends the words to the tasks without inlining them in the query plan.
    bloom_filter = hashes.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    word_index, mask = _word_index_and_mask(key_hash, len(words))
    return bloom_filter[word_index].bitwiseAND(mask) == mask


def _word_index_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a hash's word index and bit mask. Each mask bit is chosen by six low bits of the hash."""
    one = F.lit(1).cast("long")
    offsets = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bits = [F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets]
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    return word_index.cast("int"), reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
