"""Share splits found in unadjusted prices, and closes that are comparable across them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE

SPLIT_RATIOS = (2, 3, 4, 5, 10, 20)
TOLERANCE_PERCENT = 5


def split_adjusted_closes(facts: DataFrame) -> DataFrame:
    """Per bar: its close, the product of all later splits, and the close divided by it.

    A bar starts an r-for-1 split if r times its open is within 5 percent of
    the close of its symbol's previous bar, however long ago that was. The
    products run backwards from each symbol's last bar, which has factor 1.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    before = F.lag("close_price").over(by_date)
    bars = facts.select("symbol", "date", "open_price", "close_price", before.alias("before"))
    ratio = F.lit(1)
    for r in SPLIT_RATIOS:
        off = F.abs(F.col("open_price") * r - F.col("before")) * 100
        ratio = F.when((F.col("before") > 0) & (off <= F.col("before") * TOLERANCE_PERCENT), r).otherwise(ratio)
    later = F.product("ratio").over(by_date.rowsBetween(1, Window.unboundedFollowing))
    factor = F.coalesce(later, F.lit(1.0)).cast("bigint")
    adjusted = F.round(F.col("close_price") / F.col("factor"), 4).cast(PRICE)
    return bars.withColumn("ratio", ratio).withColumn("factor", factor).select(
        "symbol", "date", "close_price", "factor", adjusted.alias("adj_close")
    )
