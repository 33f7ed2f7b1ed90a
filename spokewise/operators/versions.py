"""Pick the current version of each key among several rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest by `order`, then by its values.

    Implemented as a hash aggregate of `max(struct(order..., values...))`, so
    each map task keeps only its local winner per key before the shuffle (a
    hot key costs one row per task, not all its rows). Remaining ties between
    differing rows are broken by the row values themselves, which makes the
    result independent of partitioning.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in columns])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])
