"""A runtime Bloom filter that lets a scan drop most of the rows a later join would discard."""

import re
from collections.abc import Sequence

from pyspark import SparkConf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.functions.names import unique_column_name
from ebbline.workspace import stage

# A Bloom filter of this many 64-bit words can be broadcast on any cluster.
BLOOM_FILTER_WORDS = 1 << 20
# With this many keys, a filter of that size has a false positive rate below 1%.
BLOOM_FILTER_CAPACITY = 4 * BLOOM_FILTER_WORDS
# Cap the filter size to stay within Spark's 8 GB broadcast limit.
MAX_BLOOM_FILTER_WORDS = 1 << 26

# A broadcast word takes up to 64 bytes, and a filter may use up to 1/16 of the heap.
_HEAP_BYTES_PER_WORD = 16 * 64


def affordable_words(conf: SparkConf) -> int:
    """Return the maximum filter size in words, given the driver and executor heap sizes."""

    def get_heap_bytes(config_key: str) -> int:
        number, unit = re.match(
            r"\s*(\d+)([bkmgtp]?)", conf.get(config_key, "1g").lower()
        ).groups()
        return int(number) << 10 * "bkmgtp".index(unit or "b")

    min_heap_bytes = min(
        map(get_heap_bytes, ("spark.driver.memory", "spark.executor.memory"))
    )
    return min(
        max(min_heap_bytes // _HEAP_BYTES_PER_WORD, BLOOM_FILTER_WORDS),
        MAX_BLOOM_FILTER_WORDS,
    )


class Sieve:
    """A Bloom filter of bounded size over the keys of a table.

    It lets a scan select the few relevant rows without shuffling their text. False positives are
    possible but false negatives are not, so an exact match must follow. Only non-zero words are
    stored, so the filter grows with its keys, up to `words` (default: `affordable_words`). If
    `reused` is true, it is computed and staged eagerly; otherwise it is evaluated lazily as part of
    the plan that applies it.
    """

    def __init__(
        self,
        df: DataFrame,
        *key: Column | str,
        words: int | None = None,
        reused: bool = True
    ) -> None:
        self._words = words or affordable_words(df.sparkSession.sparkContext.getConf())
        word_index, bitmask = self._place(key)
        filter_df = df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bitmask).alias("bits")
        )
        # One partition is enough: there are at most `words` rows and every broadcast reads them all.
        self._table = stage(filter_df.repartition(1)) if reused else filter_df

    def _place(self, key: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key)
        bit_positions = (
            F.shiftrightunsigned(key_hash, shift).bitwiseAND(63)
            for shift in (46, 52, 58)
        )
        one = F.lit(1).cast("bigint")
        mask1, mask2, mask3 = (
            F.call_function("shiftleft", one, n.cast("int")) for n in bit_positions
        )
        return F.pmod(key_hash, F.lit(self._words)), mask1.bitwiseOR(mask2).bitwiseOR(
            mask3
        )

    def flag(self, df: DataFrame, name: str, *key: Column | str) -> DataFrame:
        """Add a boolean column `name` that indicates whether the key may be present.

        The key columns must have the same types as those used to build the filter.
        """
        word_index, bitmask = self._place(key)
        word_column = unique_column_name(df, "sieve_word")
        bits_column = unique_column_name(df, "sieve_bits")
        filter_df = F.broadcast(self._table.toDF(word_column, bits_column))
        joined = df.join(filter_df, word_index == F.col(word_column), "left")
        might_contain = F.col(bits_column).bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.withColumn(name, might_contain).drop(word_column, bits_column)

    def condition(self, *key: Column | str) -> Column:
        """Return a predicate for whether the key may be present, with the filter inlined.

        Unlike a join, it can be pushed down to a file listing. Use it only when `words` is small.
        """
        word_index, bitmask = self._place(key)
        words_by_index = dict(zip(*self._table.toArrow().to_pydict().values()))
        words = array_literal(
            (words_by_index.get(i, 0) for i in range(self._words)), "bigint"
        )
        return words[word_index.cast("int")].bitwiseAND(bitmask) == bitmask

    def split(self, df: DataFrame, *key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be present and rows whose key is definitely absent."""
        flag_column = unique_column_name(df, "present")
        flagged = self.flag(df, flag_column, *key)
        return flagged.filter(F.col(flag_column)).drop(flag_column), flagged.filter(
            ~F.col(flag_column)
        ).drop(flag_column)

    def keep(self, df: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key may be present."""
        return self.split(df, *key)[0]
