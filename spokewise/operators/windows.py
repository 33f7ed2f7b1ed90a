"""Row-based rolling features over an ordered series (rain history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_rain_history(df: DataFrame, precip: str = "precipitation_mm", by=("location",),
                     order: str = "datetime", threshold: float = 0.1, rows: int = 3,
                     digits: int | None = 2, rain_flag: str = "is_rainy") -> DataFrame:
    """Add `is_rainy`, `precip_last_3h` and `mins_since_rain` to an hourly series.

    Counts rows, not hours, per series in `by` ordered by `order`: a missing
    hour shifts the features (see the weather gap report).

    A series is worked on in blocks of a calendar month, so that no task holds
    all of it however many years it covers. Each block hands on its number of
    rows, its last readings and its last rain; one row a block is all that the
    series is ever ordered by as a whole.
    """
    by = list(by)
    block = F.coalesce(F.year(order) * 12 + F.month(order), F.lit(0))
    rainy = F.coalesce(F.col(precip) > F.lit(threshold), F.lit(False))
    out = df.withColumn(rain_flag, rainy).withColumn("_block", block)
    in_block = Window.partitionBy(*by, "_block").orderBy(order)
    out = (out.withColumn("_rn", F.row_number().over(in_block))
           .withColumn("_rain", F.max(F.when(F.col(rain_flag), F.col("_rn"))).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
           # As structs, because a list leaves out nulls, and a missing reading counts as a row.
           .withColumn("_prev", F.collect_list(F.struct(F.col(precip).cast("double").alias("p"))).over(in_block.rowsBetween(-rows, -1))))

    tail = F.struct("_rn", F.struct(F.col(precip).cast("double").alias("p")).alias("r"))
    left = F.count("*").over(Window.partitionBy(*by, "_block")) - F.col("_rn")
    blocks = (out.withColumn("_left", left).groupBy(*by, "_block")
              .agg(F.count("*").alias("_n"), F.max("_rain").alias("_last"),
                   F.sort_array(F.collect_list(F.when(F.col("_left") < rows, tail)))["r"].alias("_tail")))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    near = Window.partitionBy(*by).orderBy("_block").rowsBetween(-rows, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    carried = blocks.select(*(F.col(c).alias(f"_by_{c}") for c in by), F.col("_block").alias("_at"), "_before",
                            F.max(F.col("_before") + F.col("_last")).over(earlier).alias("_rain_before"),
                            F.flatten(F.collect_list("_tail").over(near)).alias("_readings"))
    same = F.col("_block") == F.col("_at")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    out = out.join(carried, same)

    seen = F.concat("_readings", "_prev")
    last = F.slice(seen, F.greatest(F.size(seen) - (rows - 1), F.lit(1)), rows)
    total = F.aggregate(last, F.lit(0.0), lambda acc, r: acc + F.coalesce(r["p"], F.lit(0.0)))
    at = F.col("_before") + F.col("_rn")
    last_rain = F.coalesce(F.col("_before") + F.col("_rain"), F.col("_rain_before"))
    return out.select(*df.columns, rain_flag, (total if digits is None else F.round(total, digits)).alias("precip_last_3h"),
                      F.coalesce((at - last_rain).cast("double") * 60.0, F.lit(0.0)).alias("mins_since_rain"))
