"""Semi-join reduction: use a Bloom filter to drop most non-matching rows at scan time, before a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roadledger.sources.workspace import materialize

# Caps the broadcast at 2^21 64-bit words. With 16 million keys, the false positive rate is 3%.
ADDRESS_BITS = 21
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 12
_MAX_FILL_RATIO = 0.85

# Each task shuffles one row per word it sets, so a few large tasks shuffle far less than many small ones.
_KEYS_PER_TASK = 8_000_000


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter (Putze et al., 2007), stored as a DataFrame of its non-zero `words`.

    All bits for a key fall in one word, so the filter is built with an aggregation and probed with one lookup.
    """

    on: Sequence[str]
    address_bits: int
    words: DataFrame | None

    @classmethod
    def of(
        cls, keys: DataFrame, on: Sequence[str], address_bits: int = ADDRESS_BITS
    ) -> BloomFilter:
        """Build a filter from `keys`, which may contain duplicates. `words` is None if the filter is saturated."""
        word_index, mask = _word_index_and_mask(on, address_bits)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        observation = Observation()
        words = materialize(
            words.observe(observation, F.sum(F.bit_count("_bits")).alias("set"))
        )
        is_saturated = (observation.get.get("set") or 0) > _MAX_FILL_RATIO * (
            64 << address_bits
        )
        return cls(on, address_bits, None if is_saturated else words)

    @classmethod
    def sized(cls, keys: DataFrame, on: Sequence[str], n_keys: int) -> BloomFilter:
        """Build a filter for about `n_keys` keys, just large enough for a target false positive rate of 10%."""
        coalesced_keys = keys.coalesce(n_keys // _KEYS_PER_TASK + 1)
        return cls.of(
            coalesced_keys,
            on,
            min(max((n_keys // _KEYS_PER_WORD).bit_length(), 10), ADDRESS_BITS),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all matching rows plus some false positives, without a shuffle. Key types must match the filter's."""
        return df if self.words is None else self._joined(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passing`: rows whose key is definitely not in the filter."""
        return df.limit(0) if self.words is None else self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_index_and_mask(self.on, self.address_bits)
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def _word_index_and_mask(on: Sequence[str], address_bits: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return F.shiftrightunsigned(key_hash, 64 - address_bits), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
