"""Filter a large table by a smaller set of keys, avoiding a shuffle of non-matching rows.

Small key sets are broadcast directly. For larger sets, a Bloom filter is broadcast to prefilter
rows before the exact join. The filter's size is capped: beyond a few million keys its false
positive rate rises, which increases shuffle volume but never changes the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from spectadeck.operators.joins import join_null_safe

BROADCAST_KEYS_SETTING = "spark.spectadeck.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 25_000

# The Bloom filter is a table of 64-bit words. Each key sets three bits in a single word.
KEYS_PER_WORD = 4
MAX_WORDS = 1_000_000
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class KeySet:
    """A set of join keys. Rows match by null-safe equality on every column of `keys`."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Count and wrap `keys`. They are reread on each use, so materialize costly ones first."""
        return cls(keys, keys.count())

    def __bool__(self) -> bool:
        return self.size > 0

    @property
    def is_small(self) -> bool:
        conf = self.keys.sparkSession.conf
        return self.size <= int(
            conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` without a shuffle, keeping all matches and possibly false positives."""
        if self.is_small:
            return self._join(df, "left_semi")
        return self._tested(df).where("_passes").drop("_passes")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, with no false positives."""
        return self._join(df if self.is_small else self.narrow(df), "left_semi")

    def without(self, df: DataFrame) -> list[DataFrame]:
        """Return the non-matching rows in parts: the unshuffled part, then any shuffled part."""
        if self.is_small:
            return [self._join(df, "left_anti")]
        bloom_negatives = self._tested(df).where("NOT _passes").drop("_passes")
        return [bloom_negatives, self._join(self.narrow(df), "left_anti")]

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = broadcast(self.keys) if self.is_small else self.keys
        return join_null_safe(df, keys, self.keys.columns, how)

    def _tested(self, df: DataFrame) -> DataFrame:
        """Probe the Bloom filter and add `_passes`, true for matches and false positives."""
        dtypes = dict(df.dtypes)
        # Cast both sides, since equal numbers of different types can hash differently.
        cast_keys = ", ".join(
            f"try_cast(`{name}` AS {dtypes[name]})" for name in self.keys.columns
        )
        hash_expr = f"xxhash64({cast_keys}) AS _hash"
        word_count = min(MAX_WORDS, math.ceil(self.size / KEYS_PER_WORD))
        word_expr = f"pmod(shiftright(_hash, 18), {word_count}) AS _word"
        bloom_filter = self.keys.selectExpr(hash_expr).selectExpr(
            word_expr, f"{_BLOOM_MASK_EXPR} AS _bits"
        )
        bloom_filter = bloom_filter.groupBy("_word").agg(bit_or("_bits").alias("_set"))
        return (
            df.selectExpr("*", hash_expr)
            .selectExpr("*", word_expr, f"{_BLOOM_MASK_EXPR} AS _bits")
            .join(broadcast(bloom_filter), "_word", "left")
            .select(*df.columns, expr("(_set & _bits) <=> _bits AS _passes"))
        )
