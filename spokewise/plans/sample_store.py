"""A tuning sample that grows by month: new rides join it without reading the old ones again.

The sample takes the rides with the smallest id hashes of each stratum. So it
is enough to keep, per month and stratum, the number of rides and somewhat more
than its share of the smallest hashes: whatever months come later, the sample
of all of them lies within what was kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import tables
from spokewise.functions.time import hour_bucket, month_label
from spokewise.operators.sampling import stratified_sample
from spokewise.plans import features
from spokewise.plans.model import SAMPLE_FRACTION, STRATA, TEST_START, model_input
from spokewise.session import scratch_path, stored

MONTHLY = ["month_label", *STRATA]
#: What is kept of a month beyond its own sample: half as much again, and so many rows of each stratum.
MARGIN, SPARE = 1.5, 20


def extend_sample(table: DataFrame, home: str, months: Sequence[str], fraction: float = SAMPLE_FRACTION,
                  margin: float = MARGIN, spare: int = SPARE) -> DataFrame:
    """Take `months` of the feature table into the sample stored in `home`, and return the sample of all its months.

    It equals `tuning_sample` of all these months' rides. A month that is there
    already is replaced. Only `months` are read from `table`, unless an older
    month turns out to have kept too little; it is then read again with twice
    the margin.
    """
    spark = table.sparkSession
    rows = (table.select(month_label("started_at").alias("month_label"), *model_input(table, keep_id=True).columns)
            .withColumn("hour_bucket", hour_bucket("hour")))
    last = F.max(F.struct(F.md5("ride_id"), "ride_id"))
    while months:
        new = rows.where(F.col("month_label").isin(list(months)))
        lowest = stored(stratified_sample(new, MONTHLY, "ride_id", min(1.0, fraction * margin), spare), "lowest-hashes")
        sizes = stored(new.groupBy(*MONTHLY).agg(F.count("*").alias("n")), "stratum-sizes")
        tables.replace_partitions(lowest, f"{home}/lowest", "month_label", months)
        tables.replace_partitions(sizes, f"{home}/sizes", "month_label", months)

        lowest = tables.read_table(spark, f"{home}/lowest", lowest.schema)
        sizes = tables.read_table(spark, f"{home}/sizes", sizes.schema)
        whole = sizes.groupBy(*STRATA).agg(F.sum("n").alias("n"))
        sample = stored(stratified_sample(lowest, STRATA, "ride_id", fraction, sizes=whole), "sample")
        # A month of which not all rides were kept must reach as far as the sample does.
        reach = lowest.groupBy(*MONTHLY).agg(F.count("*").alias("kept"), last.alias("reach")).join(sizes, MONTHLY).where("kept < n")
        short = reach.join(sample.groupBy(*STRATA).agg(last.alias("needed")), STRATA).where("reach < needed")
        months = [r[0] for r in short.select("month_label").distinct().collect()]
        margin, spare = margin * 2, spare * 2
    return sample.select(*model_input(table, keep_id=True).columns)


def growing_tuning_sample(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """The tuning sample of the training year, extended by the months since, for a search on all rides so far."""
    home = home or scratch_path(spark, "growing-sample")
    table = stored(features.features_from_root(spark, root), "features")
    months = sorted(r[0] for r in table.select(month_label("started_at")).distinct().collect())
    first = TEST_START.strftime("%Y-%m")
    sample = extend_sample(table, home, [m for m in months if m < first] or months)
    later = [m for m in months if m >= first]
    return extend_sample(table, home, later) if later else sample
