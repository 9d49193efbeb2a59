"""Tell rows that surely have no partner from others, so that only few rows are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits by which ``with_maybe`` remembers values: two megabytes, whatever their number.
MARK_BITS = 1 << 24


def with_maybe(df: DataFrame, column: str, held: DataFrame) -> DataFrame:
    """Add maybe to ``df``: false only where the value of ``column`` is surely not in that column of ``held``.

    Rows with false need no join with ``held``. Each value of ``held`` sets one
    bit, and every task gets these bits, whose size is fixed.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(MARK_BITS)) + 1
    bits = held.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")
    )
    marked = df.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_bucket", "left")
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (at % 8 + 1).cast("int"))) != 0
    return marked.withColumn("maybe", F.coalesce(is_set, F.lit(False))).select(*df.columns, "maybe")
