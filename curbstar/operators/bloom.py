"""Prefilter a large table by the keys of a smaller one, without shuffling the large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

# The filter has at most 2**20 64-bit words, enough for a low false positive rate at about ten million keys.
_WORD_BITS = 20


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` columns of ``key_source``. Null is treated as a regular value.

    There are no false negatives, provided the probed key columns have the same types. The filter's size is
    bounded regardless of the number of keys, so it is always broadcast; more keys only raise the false positive rate.
    """

    def __init__(self, key_source: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._types = [key_source.schema[key].dataType for key in keys]
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        self._word = f"shiftrightunsigned({key_hash}, {64 - _WORD_BITS})"
        self._bits = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
        self.words = key_source.groupBy(expr(f"{self._word} AS _word")).agg(
            expr(f"bit_or({self._bits}) AS _bits")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that :meth:`passing` excludes."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        if [df.schema[key].dataType for key in self._keys] != self._types:
            raise TypeError(
                f"the columns {self._keys} must have the types {self._types}"
            )
        return df.join(broadcast(self.words), self._is_set(), how)

    def _is_set(self) -> Column:
        return expr(f"_word = {self._word} AND _bits & {self._bits} = {self._bits}")
