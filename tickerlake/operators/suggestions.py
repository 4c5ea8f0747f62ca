"""Nearest tickers for mistyped symbols and company names.

Two texts at most two edits apart have a common form that is left when up to
two characters are deleted from each. All such forms are joined by equality,
and only pairs that meet there are measured, so no typo is compared with every
ticker. A text has hundreds of forms, far more than the size of its table lets
Spark expect, so that join is a sort-merge join and never a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.lookups import trim_space

MAX_EDITS = 2


def _one_deleted(text: Column) -> Column:
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda k: k > 0)
    return F.transform(places, lambda k: F.concat(F.substring(text, 1, k - 1), F.substring(text, k + 1, F.length(text))))


def _forms(df: DataFrame, text_col: str) -> DataFrame:
    """The rows of ``df``, once for each form of the text with at most ``MAX_EDITS`` characters deleted."""
    forms = F.array(F.col(text_col))
    for _ in range(MAX_EDITS):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, _one_deleted))))
    return df.withColumn("_form", F.explode(F.transform(forms, lambda form: F.xxhash64(form))))


def nearest_tickers(typos: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per distinct ``typo`` all tickers at its smallest distance, if that is at most two edits.

    Typos and the symbols and names of tickers are compared in lower case and
    without surrounding white space. An edit inserts, deletes or replaces one
    character. NULL texts match nothing.
    """
    asked = typos.select(F.lower(trim_space(F.col("typo"))).alias("typo")).where("typo is not null").distinct()
    texts = tickers.select("symbol", F.explode(F.array("symbol", "name")).alias("text"))
    texts = texts.select("symbol", F.lower(trim_space(F.col("text"))).alias("text")).where("text is not null").distinct()
    forms = _forms(texts.select("text").distinct(), "text")
    met = _forms(asked, "typo").hint("merge").join(forms, "_form").select("typo", "text").distinct()
    near = met.withColumn("distance", F.levenshtein("typo", "text", MAX_EDITS)).where("distance >= 0")
    found = near.join(texts, "text").groupBy("typo", "symbol").agg(F.min("distance").alias("distance"))
    least = F.min("distance").over(Window.partitionBy("typo"))
    return found.withColumn("_least", least).where("distance = _least").select("typo", "symbol", "distance")
