"""Running totals over the ordered rows of a key, when one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(
    rows: DataFrame, key: str, part: str, order: list[str], sums: Mapping[str, Column] | None = None, greatest: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add to each row what the earlier rows of its ``key`` sum up to, and their greatest values.

    Rows are ordered by ``part``, then by ``order``, which must be unique within a part.
    Parts are totalled first and the totals are run over; then each part is run over by
    itself. So no task needs more than one part of a key, or one row for each of its parts.
    Sums over nothing are 0, greatest values NULL. The greatest of structs that begin with
    the order is the latest value.
    """
    values = {**(sums or {}), **(greatest or {})}
    added = {name: F.sum if name in (sums or {}) else F.max for name in values}
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    valued = rows.withColumns(values)
    totals = valued.groupBy(key, part).agg(*(add(n).alias(n) for n, add in added.items()))
    earlier = totals.select(key, part, *(add(n).over(before.partitionBy(key).orderBy(part)).alias(f"{n}_parts") for n, add in added.items()))
    inside = before.partitionBy(key, part).orderBy(*order)
    both = valued.join(earlier, [key, part]).select(*rows.columns, *(f"{n}_parts" for n in added), *(add(n).over(inside).alias(n) for n, add in added.items()))

    def combined(name: str) -> Column:
        here, parts = F.col(name), F.col(f"{name}_parts")
        return F.coalesce(here, F.lit(0)) + F.coalesce(parts, F.lit(0)) if name in (sums or {}) else F.greatest(here, parts)

    return both.select(*rows.columns, *(combined(n).alias(n) for n in added))
