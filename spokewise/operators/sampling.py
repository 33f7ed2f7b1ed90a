"""Deterministic stratified sampling with exact per-stratum sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import stored

# Hash-prefix bins per stratum: the boundary bin is the only one ranked.
HASH_PREFIX_DIGITS = 3


def stratified_sample(df: DataFrame, strata: Sequence[str], id_col: str,
                      fraction: float = 0.1, spare: int = 0, sizes: DataFrame | None = None) -> DataFrame:
    """Keep exactly ceil(fraction * n) rows of each stratum of n rows.

    The kept rows are those whose lower-case hexadecimal MD5 of `id_col` is
    smallest, ties broken by the id, so sizes and membership never depend on
    partitioning and no stratum is left empty. `spare` more rows are kept of
    each stratum, as far as it has them. Where `df` holds only the smallest
    hashes of its strata, `sizes` (the strata and `n`) tells their full sizes.

    A stratum may be huge (one can hold a third of all rows), so rows are never
    ranked stratum-wide. Rows are binned by the first hex digits of their hash;
    per-(stratum, bin) counts (bounded by strata x 4096, whatever the data
    size) tell which bins are kept whole and which single bin per stratum is
    cut. Only rows of kept bins pass the join, and each window partition is one
    (stratum, bin), about 1/4096 of its stratum.
    """
    strata = list(strata)
    h = F.md5(F.col(id_col).cast("string"))
    rows = df.withColumn("_h", h).withColumn("_bin", F.substring("_h", 1, HASH_PREFIX_DIGITS))
    counts = rows.groupBy(*strata, "_bin").agg(F.count("*").alias("_c"))
    w_s = Window.partitionBy(*strata)
    w_cum = w_s.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    frac = F.lit(str(fraction)).cast("decimal(12,9)")
    if sizes is None:
        counts = counts.withColumn("_n", F.sum("_c").over(w_s))
    else:
        counts = counts.join(sizes.select(*strata, F.col("n").alias("_n")), strata)
    plan = (counts.withColumn("_k", F.ceil(F.col("_n").cast("decimal(20,0)") * frac).cast("bigint") + spare)
            .withColumn("_cum", F.sum("_c").over(w_cum))
            .withColumn("_before", F.col("_cum") - F.col("_c"))
            .where(F.col("_before") < F.col("_k"))
            .withColumn("_need", F.least(F.col("_c"), F.col("_k") - F.col("_before")))
            .select(*strata, "_bin", "_need"))
    plan = stored(plan, "sampling-plan")
    kept = rows.join(plan, [*strata, "_bin"], "inner")
    w_bin = Window.partitionBy(*strata, "_bin").orderBy("_h", id_col)
    out = (kept.withColumn("_pos", F.row_number().over(w_bin))
           .where(F.col("_pos") <= F.col("_need")))
    return out.drop("_h", "_bin", "_need", "_pos")
