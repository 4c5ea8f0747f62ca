"""How often logged SQL gives the right answer to questions for a symbol's last close.

The questions state a symbol and a day, so the warehouse can answer them itself.
Most statements written for them are look-ups of one form. Those are run together
as a join, however many there are; the others as :mod:`tickerlake.plans.sql_execute` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators import audit
from tickerlake.operators.lookups import asof_bars
from tickerlake.plans.sql_execute import RESULT_ROWS, execute_texts, register_views

QUESTION = r"(?U)^What was the close of (\S+) before (\d{4}-\d{2}-\d{2})\?"
# SELECT close_price FROM fact_ohlcv WHERE symbol = '..' AND date < '..' ORDER BY date DESC LIMIT 1
LOOKUP = (
    r"(?i)^\s*select\s+close_price\s+from\s+fact_ohlcv\s+where\s+symbol\s*=\s*'([^'\\]*)'\s+and\s+date\s*<\s*'(\d{4}-\d{2}-\d{2})'"
    r"\s+order\s+by\s+date\s+desc\s+limit\s+1\s*;?\s*$"
)
# The word with an even number of quotes after it, so outside of string literals.
CURRENT_DATE = r"(?i)\bcurrent_date\b(?=(?:[^']*+'[^']*+')*+[^']*+$)"
# A result row as JSON with one number, and one with nothing but NULL.
ONE_NUMBER = r'^\{"(?:[^"\\]|\\.)*+":(-?\d[\d.]*(?:[eE][+-]?\d+)?)\}$'
ALL_NULL = r'^\{(?:"(?:[^"\\]|\\.)*+":null,?)*+\}$'


def _part(c: Column, pattern: str, group: int) -> Column:
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def answer_accuracy(statements: DataFrame, tables: dict[str, DataFrame], result_path: str) -> DataFrame:
    """One row per logged question for a last close: the right one, the one its SQL gives, and a status.

    ``status`` is ``rejected`` (by the query policy), ``failed``, ``right`` or
    ``wrong``. A result other than one number is right only if there is no close
    and the result holds no value. ``tables`` are the warehouse tables by name;
    result rows of statements that are run one by one go to ``result_path``.
    """
    question = F.col("question")
    asked = audit.distinct_statements(statements).select(
        "*", _part(question, QUESTION, 1).alias("symbol"), _part(question, QUESTION, 2).try_cast("date").alias("day")
    ).where(F.col("symbol").isNotNull() & F.col("day").isNotNull())
    text = F.regexp_replace("validated_sql", F.lit(CURRENT_DATE), F.concat(F.lit("DATE '"), F.to_date("asked_at").cast("string"), F.lit("'")))
    audited = audit.audit_statements(asked).select("stmt_id", "symbol", "day", "is_valid", text.alias("sql_text"))
    audited = audited.withColumn("sql_symbol", _part(F.col("sql_text"), LOOKUP, 1)).withColumn(
        "sql_day", _part(F.col("sql_text"), LOOKUP, 2).try_cast("date")
    ).checkpoint()

    wanted = audited.select("symbol", "day").union(audited.select("sql_symbol", "sql_day"))
    closes = asof_bars(wanted, tables["fact_ohlcv"], ("close_price",)).checkpoint()
    right = closes.select("symbol", "day", F.col("close_price").alias("right_close"))
    looked_up = closes.select(F.col("symbol").alias("sql_symbol"), F.col("day").alias("sql_day"), F.col("close_price").alias("looked_up"))

    is_lookup = F.col("sql_day").isNotNull()
    others = audited.where(F.col("is_valid") & ~is_lookup).select("sql_text").distinct()
    register_views(tables)
    errors = execute_texts(statements.sparkSession, others, result_path)
    row = F.col("row_json")
    results = statements.sparkSession.read.schema(RESULT_ROWS).parquet(result_path).groupBy("sql_text").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(_part(row, ONE_NUMBER, 1)).alias("number"),
        F.bool_and(row.rlike(ALL_NULL)).alias("empty"),
    )
    number = F.when(F.col("rows") == 1, F.round(F.col("number").try_cast("decimal(38,10)"), 4).try_cast("decimal(12,4)"))
    given = F.when(is_lookup, F.col("looked_up")).otherwise(number)
    empty = F.when(is_lookup, F.col("looked_up").isNull()).otherwise(F.coalesce("empty", F.lit(True)))
    status = (
        F.when(~F.col("is_valid"), "rejected")
        .when(F.col("error").isNotNull(), "failed")
        .when(F.coalesce(F.col("given_close") == F.col("right_close"), F.col("right_close").isNull() & empty), "right")
        .otherwise("wrong")
    )
    return (
        audited.join(right, ["symbol", "day"], "left")
        .join(looked_up, ["sql_symbol", "sql_day"], "left")
        .join(results, "sql_text", "left")
        .join(errors, "sql_text", "left")
        .withColumn("given_close", given)
        .select("stmt_id", "symbol", "day", "right_close", "given_close", status.alias("status"))
    )
