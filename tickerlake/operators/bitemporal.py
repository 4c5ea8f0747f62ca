"""What a price look-up would have answered when it was asked.

A bar has two times: its own date, and the time from which the warehouse could
know it. A response replaces the bar's earlier version, so each version is
visible from its landing to the next one's; a response that holds two different
rows for a bar hides it meanwhile. The answer at the time of asking is the last
bar before the wanted day among those visible then.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import ship_package

# Look-ups of one symbol are answered in lots of about this many.
LOT_REQUESTS = 50_000


def visibility_changes(versions: DataFrame) -> DataFrame:
    """When each bar appears or disappears: one row per change, far fewer than versions.

    ``versions`` has symbol, date, fetched_at, delivery_id and is_dup (hidden).
    """
    in_order = Window.partitionBy("symbol", "date").orderBy("fetched_at", "delivery_id")
    # Of responses landed at the same time only the last one ever counts.
    last = F.lead("fetched_at").over(in_order)
    seen = versions.withColumn("_next", last).where(F.col("_next").isNull() | (F.col("_next") > F.col("fetched_at")))
    shown = ~F.col("is_dup")
    before = F.coalesce(F.lag(shown).over(in_order), F.lit(False))
    return seen.select("symbol", "date", "fetched_at", shown.alias("shown"), before.alias("_before")).where("shown <> _before").drop("_before")


def last_visible_dates(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Per request (request_id, symbol, day, requested_at) the last bar date before ``day`` visible when it was asked.

    The changes of a symbol, about one per trading day, go to each lot of its
    requests, so that a symbol asked for in a third of all look-ups is spread
    over many tasks. A lot is worked through in order of time with a sorted
    list of the visible dates. Requests without such a bar are left out.
    """
    ship_package(requests.sparkSession)
    lots = requests.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / LOT_REQUESTS).alias("lots"))
    asked = requests.join(lots, "symbol").select(
        "request_id", "symbol", F.unix_date("day").alias("day"), F.col("requested_at").alias("at"), F.pmod(F.xxhash64("request_id"), "lots").alias("lot")
    )
    copies = changes.join(lots, "symbol").select(
        "symbol", F.unix_date("date").alias("day"), F.col("fetched_at").alias("at"), "shown", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)).alias("lot")
    )

    def answer(asked: pa.Table, changes: pa.Table) -> pa.Table:
        asked, changes = asked.sort_by("at"), changes.sort_by("at")
        events = list(zip(*(changes[c].to_pylist() for c in ("at", "day", "shown"))))
        visible, done, found = [], 0, []
        for at, day in zip(asked["at"].to_pylist(), asked["day"].to_pylist()):
            while done < len(events) and events[done][0] <= at:
                _, date, shown = events[done]
                if shown:
                    insort(visible, date)
                else:
                    visible.remove(date)
                done += 1
            place = bisect_left(visible, day)
            found.append(visible[place - 1] if place else None)
        return pa.table({"request_id": asked["request_id"], "date": pa.array(found, pa.int32())})

    grouped = asked.groupBy("symbol", "lot").cogroup(copies.groupBy("symbol", "lot"))
    found = grouped.applyInArrow(answer, "request_id long, date int").where("date is not null")
    return found.select("request_id", F.date_from_unix_date("date").alias("then_date"))


def closes_at(wanted: DataFrame, versions: DataFrame) -> DataFrame:
    """Per row of ``wanted`` (request_id, symbol, then_date, requested_at) the close of that bar's version at that time."""
    asked = wanted.select(
        "symbol", F.col("then_date").alias("date"), F.col("requested_at").alias("at"), F.lit(1).alias("_kind"), "request_id",
        F.lit(None).cast("long").alias("delivery_id"), F.lit(None).cast(versions.schema["close_price"].dataType).alias("close_price"),
    )
    known = versions.select(
        "symbol", "date", F.col("fetched_at").alias("at"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("request_id"), "delivery_id", "close_price"
    )
    so_far = Window.partitionBy("symbol", "date").orderBy("at", "_kind", "delivery_id").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("close_price", ignorenulls=True).over(so_far)
    return asked.unionByName(known).withColumn("then_close", last).where("_kind = 1").select("request_id", "then_close")


def changed_answers(requests: DataFrame, versions: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests whose answer today differs from the one they could get when asked.

    ``requests`` has request_id, requested_at, symbol and day (none null);
    ``answers`` has symbol, day, bar_date and close_price: today's answers.
    ``versions`` are all landed versions of the bars that may answer.
    """
    then = last_visible_dates(requests, visibility_changes(versions))
    dated = requests.join(then, "request_id", "left")
    closes = closes_at(dated.where("then_date is not null"), versions)
    both = dated.join(closes, "request_id", "left").join(answers, ["symbol", "day"], "left")
    same = F.col("then_date").eqNullSafe(F.col("bar_date")) & F.col("then_close").eqNullSafe(F.col("close_price"))
    return both.where(~same).select(
        "request_id", "requested_at", "symbol", "day", "then_date", "then_close", F.col("bar_date").alias("now_date"), F.col("close_price").alias("now_close")
    )
