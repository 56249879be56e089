"""Pre-filter rows before a shuffle with a Bloom filter that is always small enough to broadcast.

The filter sets one bit per hash. It has no false negatives, but false positives are possible, so
callers must still compare the actual values of the rows that pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of 64-bit words in a filter. It saturates at tens of millions of hashes.
FILTER_WORDS = 2**20


class Sieve:
    """Bloom filter over the `_hash` column of `hashes`. `hash_expr` is the SQL to hash a row."""

    def __init__(self, hashes: DataFrame, hash_expr: str, words: int = FILTER_WORDS):
        word_index = f"(shiftright({{}}, 6) & {words - 1})".format
        bit_index = "int({} & 63)".format
        self._words = hashes.groupBy(expr(f"{word_index('_hash')} AS _word")).agg(
            expr(f"bit_or(shiftleft(1L, {bit_index('_hash')})) AS _bits")
        )
        self._passes = expr(
            f"{word_index(hash_expr)} = _word AND getbit(_bits, {bit_index(hash_expr)}) = 1"
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, *keys: str, words: int = FILTER_WORDS
    ) -> "Sieve":
        """Build a filter that passes every row with duplicate `keys`. Only hashes are shuffled."""
        hash_expr = f"hash({', '.join(keys)})"
        counts = df.groupBy(expr(f"{hash_expr} AS _hash")).count()
        return cls(counts.filter("count > 1"), hash_expr, words)

    def passing(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._words), self._passes, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._words), self._passes, "left_anti")
