"""Feature hashing of origin-destination pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OD_BUCKETS = 1_000_000


def md5_mod(text, buckets: int = OD_BUCKETS) -> Column:
    """The 128-bit MD5 of the UTF-8 text, read big-endian, modulo `buckets`.

    Computed without overflow by folding the 32 hex digits in four 32-bit
    chunks: acc = (acc * 2^32 + chunk) mod buckets. Returned as a double.
    """
    h = F.md5(F.col(text) if isinstance(text, str) else text)
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(1 << 32) + chunk, F.lit(buckets))
    return acc.cast("double")


def od_pair(origin, dest) -> Column:
    """Directed origin-destination key `origin_dest`."""
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(dest) if isinstance(dest, str) else dest
    return F.concat(o, F.lit("_"), d)
