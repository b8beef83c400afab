"""Latest-value picks as mergeable aggregates.

``max_by``/``min_by`` over an ordering struct are combined map-side like any other
aggregate, so a run or key that holds a large share of rows is reduced inside each
task before the shuffle; no window has to sort a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def call_order(ts: str = "ts", seq: str = "seq") -> Column:
    """Order of logging calls: later ``ts`` wins, ties broken by greater ``seq``."""
    return F.struct(F.col(ts), F.col(seq))


def latest(value: Column | str, order: Column | None = None) -> Column:
    """The value of the latest call (by ``ts`` then ``seq``) in each group."""
    return F.max_by(value if isinstance(value, Column) else F.col(value),
                    order if order is not None else call_order())


def real(c: Column | str) -> Column:
    """``c`` with NaN turned into NULL, for aggregates that must skip NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
