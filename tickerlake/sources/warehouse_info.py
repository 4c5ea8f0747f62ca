"""A description of the warehouse tables for someone writing queries against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.warehouse import Warehouse

TABLE_KEYS = {
    "dim_tickers": ["symbol"],
    "dimtime": ["date"],
    "fact_ohlcv": ["symbol", "date"],
}


def column_list(df: DataFrame) -> str:
    """'name type, name type, ...' in schema order, with Spark's type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def samples(df: DataFrame, keys, n: int = 3) -> DataFrame:
    """The first ``n`` rows in key order, each as one JSON text, as an ordered array.

    Spark keeps only ``n`` rows per task before the final sort.
    """
    w = Window.orderBy(*keys)
    first = df.orderBy(*keys).limit(n).withColumn("_rn", F.row_number().over(w))
    return first.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", F.to_json(F.struct(*df.columns)).alias("j")))),
            lambda s: s["j"],
        ).alias("samples")
    )


def table_info(warehouse: Warehouse) -> DataFrame:
    """One row per warehouse table: its columns with types and three sample rows."""
    tables = {
        "dim_tickers": warehouse.tickers(),
        "dimtime": warehouse.calendar(),
        "fact_ohlcv": warehouse.facts().drop("year"),
    }
    out = None
    for name, df in tables.items():
        part = samples(df, TABLE_KEYS[name]).select(
            F.lit(name).alias("table_name"), F.lit(column_list(df)).alias("columns"), "samples"
        )
        out = part if out is None else out.unionByName(part)
    return out
