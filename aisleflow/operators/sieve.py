"""Bloom filter pre-filtering, so that only the rows a join or aggregate needs are shuffled.

A :class:`Sieve` is a Bloom filter stored as a table of 64-bit words. It matches every row of the
keys it was built from, plus all rows of a few false-positive keys, so an exact step must follow.
Its size is bounded, which makes it safe to broadcast: more keys only raise the false-positive rate.

The input is read once to build the filter and again to probe it, and must be the same both times.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# At most 2**20 words, or 8 MB of bits. Five million keys give a false-positive rate of about 1%.
ADDRESS_BITS = 20
BITS_PER_KEY = 4


def _address(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - ADDRESS_BITS)


def _bloom_bit_mask(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _build_bloom_words(key_hashes: DataFrame) -> DataFrame:
    key_hash = col("_digest")
    by_address = key_hashes.groupBy(_address(key_hash).alias("_address"))
    return by_address.agg(bit_or(_bloom_bit_mask(key_hash)).alias("_word"))


def _hash_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(xxhash64(key).alias("_digest"))


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on the column ``key``, which must have the same type in every input.

    Null is treated as a regular key value.
    """

    key: str
    words: DataFrame

    @classmethod
    def of_keys(cls, key: str, rows: DataFrame) -> "Sieve":
        """Build a Bloom filter of all keys in ``rows``."""
        return cls(key, _build_bloom_words(_hash_keys(rows, key)))

    @classmethod
    def of_repeats(cls, key: str, *dfs: DataFrame) -> "Sieve":
        """Build a Bloom filter of the duplicate keys in the union of ``dfs``.

        Only a 64-bit hash of each row's key is shuffled.
        """
        key_hashes = reduce(DataFrame.union, [_hash_keys(rows, key) for rows in dfs])
        return cls(
            key,
            _build_bloom_words(
                key_hashes.groupBy("_digest").count().filter(col("count") > 1)
            ),
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(self.key)
        missing_bits = _bloom_bit_mask(key_hash).bitwiseAND(bitwise_not("_word"))
        join_condition = [col("_address") == _address(key_hash), missing_bits == 0]
        return rows.join(broadcast(self.words), join_condition, how)
