"""Looking up one row per key for rows whose keys may be very uneven."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch.session import scratch_path


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once inside an expression."""
    return F.transform(F.array(value), use)[0]


def check_columns(kept: Sequence[str], results: Sequence[str]) -> None:
    """Fail if a kept column is named like one of the results."""
    if clash := sorted(set(kept) & set(results)):
        raise ValueError(f"columns named like results: {', '.join(clash)}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back: it is computed once and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, per_key: DataFrame, keys: list[str], part: str) -> DataFrame:
    """Left join of rows with a table that has one row per key, dealt by key and part.

    part is a column that spreads the rows of any key (the scan partition they came from). The table is first joined
    to the distinct (key, part) pairs, at most one a part for each key, so no task gets all rows of a frequent key.
    """
    heads = rows.select(*keys, part).distinct().join(per_key, keys)
    return rows.join(heads, [*keys, part], "left")


#: Bits of the filter that only_near_matches broadcasts: 16 MB, whatever the number of keys.
FILTER_BITS = 1 << 27


def only_near_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose key is surely or perhaps in keys, so that a join with them moves fewer rows.

    The keys' hashes are marked in a bitmap of fixed size, which is broadcast. No matching row is lost; of the others about
    as many stay as the share of marked bits, which grows with the number of keys.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    marks = keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("bit")).groupBy(
        "_bucket").agg(F.bitmap_construct_agg("bit").alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_bits")
