"""Additive, order-independent row checksums that can be computed in parts and combined."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash over the given columns.

    Spark's hash skips nulls, so each column's null flag is hashed too. Otherwise a value could move
    to an adjacent null column without changing the hash.
    """
    return xxhash64(*columns, *map(isnull, columns))


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate row hashes into an exact sum, including duplicate rows."""
    return F.sum(row_hash(columns).cast("decimal(20, 0)"))
