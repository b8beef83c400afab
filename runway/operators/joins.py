"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Rows and bytes a dimension may have and still be broadcast to every task. A dimension above
# them is joined with a shuffle (sort-merge, with adaptive skew splitting) instead.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20


def bounded_rows(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, and columns of variable width hold at most ``max_bytes``.

    One aggregation finds both, so each task sends one row. Nested values count as the text that shows them.
    """
    sizes = [F.octet_length(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, (BinaryType, StringType))]
    nested = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    if nested:
        sizes.append(F.octet_length(F.to_json(F.struct(*nested))))
    size = sum((F.coalesce(s, F.lit(0)) for s in sizes), F.lit(0).cast("bigint"))
    rows, held = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (held or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is within ``max_rows`` and the default number of bytes.

    Otherwise return it unchanged, so that the planner shuffles both sides on the key.
    """
    return F.broadcast(df) if bounded_rows(df, max_rows) else df
