"""Pick documents by a list of keys without shuffling all texts.

The keys are first entered in a bitmap of fixed size that every task gets. Documents whose bit
is not set are certainly not listed; only the others, with their texts, take part in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

# Bits of the bitmap: 8 MB, however many keys there are.
_BITS = 1 << 26


def _marked(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows as ``row``, with ``key`` and ``maybe``, which is false only if the key is not listed."""
    spot = lambda column: F.pmod(F.xxhash64(column), F.lit(_BITS))
    bitmap = keys.select(spot(keys.columns[0]).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")
    )
    # Packed into one column, the rows' own names can't clash with those used here.
    rows = rows.select(F.struct("*").alias("row"), key.alias("key")).withColumn("part", F.bitmap_bucket_number(spot("key")))
    rows = rows.withColumn("bit", F.bitmap_bit_position(spot("key"))).join(F.broadcast(stored(bitmap, "key-bitmap")), "part", "left")
    is_set = F.expr("shiftright(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) % 2 = 1")
    return rows.select("row", "key", F.coalesce(is_set, F.lit(False)).alias("maybe"))


def rows_in(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose key is in the one column of ``keys``, which is stored and has no nulls."""
    found = _marked(rows, key, keys).where("maybe").join(keys.toDF("listed"), F.col("key") == F.col("listed"), "left_semi")
    return found.select("row.*")


def rows_not_in(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The other rows; those without a key are among them."""
    marked = _marked(rows, key, keys)
    absent = marked.where("maybe").join(keys.toDF("listed"), F.col("key") == F.col("listed"), "left_anti")
    return marked.where("not maybe").union(absent).select("row.*")
