"""Memory growth during each boot of a host, to find leaks that only a restart clears."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.functions.timestamps import MICROS_PER_DAY, epoch_micros

#: Boot times of one boot, in order, are at most this far apart.
JITTER_MICROS = 2_000_000


def memory_leaks(raw: DataFrame) -> DataFrame:
    """Per host and boot, the slope of the straight line that fits memory use over time best, in percentage points a day.

    Rows that repeat an id count once, and readings count if their memory use is from 0 to 100. The boot time that a host reports
    jitters, so boot times belong together while each is at most two seconds after the one before. A reading belongs to the boot that
    it reports, whenever it arrives. Without two different times there is no slope.
    """
    second = F.floor(epoch_micros("boot_time") / 1_000_000)
    rows = raw.groupBy("id").agg(F.min(F.struct("host", "timestamp", "boot_time", "memory_percent")).alias("r")).select("r.*").withColumn("second", second)
    # Boot times within a second always belong together, so only a few rows for each boot have to be put in order.
    seconds = rows.groupBy("host", "second").agg(F.min("boot_time").alias("first"), F.max("boot_time").alias("last"))
    in_order = Window.partitionBy("host").orderBy("second")
    new = F.coalesce(epoch_micros("first") - F.lag(epoch_micros("last")).over(in_order) > JITTER_MICROS, F.lit(True))
    boots = seconds.withColumn("start", F.when(new, F.col("first"))).select(
        "host", "second", F.last("start", ignorenulls=True).over(in_order).alias("booted_at"))

    usable = rows.where(F.col("memory_percent").between(0.0, 100.0)).join(boots, ["host", "second"])
    days = epoch_micros("timestamp") / F.lit(float(MICROS_PER_DAY))
    fit = usable.withColumn("x", days).groupBy("host", "booted_at").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.regr_slope("memory_percent", "x").alias("slope"))
    growth = F.when(F.col("first_reading") < F.col("last_reading"), F.when(F.abs("slope") <= 1e-9, 0.0).otherwise(F.col("slope")))
    return fit.select("host", "booted_at", "readings", "first_reading", "last_reading", growth.alias("growth_per_day"))
