"""Running values per key that don't need all rows of a key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def running(df: DataFrame, keys: list[str], block: str, order: list[str], values: dict[str, Column], how: str = "sum",
            before: bool = False) -> DataFrame:
    """Add running values per ``keys`` in ``order``: sums, maxima (``max``) or the last ones that aren't NULL (``last``).

    ``block`` cuts a key's rows into pieces that follow one another in ``order``,
    such as days.  Each block is worked on apart and then takes what the few
    rows of the blocks before it add up to, so a busy key is spread over many tasks.
    ``before`` leaves the row itself out.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    blocks = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)
    fold = {"sum": F.sum, "max": F.max, "last": lambda v: F.max_by(v, F.when(v.isNotNull(), place))}[how]
    over = {"sum": F.sum, "max": F.max, "last": lambda v: F.last(v, True)}[how]
    marked = df.select("*", *[v.alias(f"_{n}") for n, v in values.items()])
    totals = marked.groupBy(*keys, block).agg(*[fold(F.col(f"_{n}")).alias(f"_{n}") for n in values])
    earlier = totals.select(*keys, block, *[over(F.col(f"_{n}")).over(blocks).alias(f"_{n}_before") for n in values])
    joined = marked.select("*", *[over(F.col(f"_{n}")).over(inside).alias(f"_{n}_inside") for n in values]).join(earlier, [*keys, block])

    def whole(n: str) -> Column:
        parts = F.col(f"_{n}_inside"), F.col(f"_{n}_before")
        if how == "sum":
            return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))
        return F.greatest(*parts) if how == "max" else F.coalesce(*parts)

    return joined.select(*df.columns, *[whole(n).alias(n) for n in values])
