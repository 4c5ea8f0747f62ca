"""The warehouse on Parquet: a year-partitioned fact table and versioned dimensions.

Layout under the warehouse root::

    fact_ohlcv/year=YYYY/month=M/   facts: one folder per calendar year, split by month
    dim_tickers/version=N/...       each run writes a whole new version
    dimtime/version=N/...           likewise for the calendar
    bar_state/year=YYYY/month=M/    per-key winning response, for replayed upserts
    quarantine/run=LABEL/...        rejected landed rows per run
    reports/NAME/run=LABEL/...      per-run reports (coverage, load report)
    metrics/NAME/...                appended monitoring metrics
    examples/NAME/run=LABEL/part=P/ training examples, one folder for each part

Facts are written with dynamic partition overwrite, so a write replaces only
the (year, month) folders present in the written rows and leaves the files of
every other year and month untouched. A year folder still holds exactly the
bars from Jan 1 to the next Jan 1; the month level inside it means a daily
run rewrites the current month, not the whole year. Dimensions are small relative to facts but still never rewritten
in place: a new version folder is written and readers take the highest
version, so an interrupted write never leaves a half-written current table.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickerlake import schemas
from tickerlake.functions.dates import calendar_attributes, default_calendar
from tickerlake.session import join_path

_VERSION_DIR = re.compile(r"/version=(\d+)/")

FACTS = "fact_ohlcv"
TICKERS = "dim_tickers"
CALENDAR = "dimtime"
BAR_STATE = "bar_state"


def periods_of(df: DataFrame, date_col: str = "date") -> list[tuple[int, int]]:
    """The distinct (year, month) pairs of ``df``'s dates: at most twelve per year, collected."""
    rows = df.select(F.year(date_col).alias("y"), F.month(date_col).alias("m")).distinct().collect()
    return sorted((r["y"], r["m"]) for r in rows)


def period_filter(periods: list[tuple[int, int]]) -> Column:
    """A filter on the partition columns that selects the given (year, month) folders."""
    keys = sorted({y * 100 + m for y, m in periods})
    return (F.col("year") * 100 + F.col("month")).isin(keys) if keys else F.lit(False)


def version_of(run_ts: dt.datetime) -> int:
    """A sortable version number from a run time, e.g. 20260101180000."""
    return int(run_ts.strftime("%Y%m%d%H%M%S"))


def _with_version(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("version", LongType())])


class Warehouse:
    """Reads and writes the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def _read(self, name: str, schema: StructType) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
            df.schema  # resolve now, so a missing folder is reported here
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def exists(self, name: str) -> bool:
        """Whether a table was created, even without rows."""
        return self._read(name, StructType([])) is not None

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # Facts -----------------------------------------------------------------

    def _layout(self) -> StructType:
        return StructType(list(schemas.FACT_OHLCV.fields) + [StructField("month", IntegerType())])

    def facts(self, periods: list[tuple[int, int]] | None = None) -> DataFrame:
        """The stored fact table; empty if none was written yet.

        ``periods`` restricts the read to those (year, month) folders, which
        prunes the scan to them.
        """
        df = self._read(FACTS, self._layout())
        if df is None:
            return self._empty(schemas.FACT_OHLCV).select(*schemas.FACT_COLUMNS)
        if periods is not None:
            df = df.where(period_filter(periods))
        return df.where(F.col("symbol").isNotNull()).select(*schemas.FACT_COLUMNS)

    def write_facts(
        self,
        facts: DataFrame,
        replace_all: bool = False,
        periods: list[tuple[int, int]] | None = None,
        dealt: bool = False,
    ) -> None:
        """Replace exactly the (year, month) folders present in ``facts`` (or the whole table).

        Folders of ``periods`` are replaced even if no row of theirs is left:
        each gets one row without a symbol, which :meth:`facts` skips.

        Rows are range-partitioned by (year, month, symbol): each task writes
        one contiguous, sorted slice, so a large month is split over many
        tasks while each task touches few folders, and Parquet row-group
        statistics let symbol and date filters skip data. Rows read from
        :meth:`bar_state` lie like that already: ``dealt`` saves their shuffle.
        """
        facts = facts.select(*schemas.FACT_COLUMNS)
        if periods:
            first_days = self.spark.createDataFrame([(f"{y:04d}-{m:02d}-01",) for y, m in periods], "day string")
            date = F.col("day").cast("date")
            known = {"date": date, "year": F.year(date)}
            facts = facts.union(
                first_days.select(*[known.get(c, F.lit(None)).cast(facts.schema[c].dataType).alias(c) for c in facts.columns])
            )
        facts = facts.withColumn("month", F.month("date"))
        (
            (facts if dealt else facts.repartitionByRange("year", "month", "symbol"))
            .sortWithinPartitions("year", "month", "symbol", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .partitionBy("year", "month")
            .parquet(self.path(FACTS))
        )

    # Per-key replay state --------------------------------------------------

    def bar_state(self, schema: StructType, periods: list[tuple[int, int]] | None = None) -> DataFrame | None:
        df = self._read(BAR_STATE, StructType(list(schema.fields) + [StructField("month", IntegerType())]))
        if df is None:
            return None
        if periods is not None:
            df = df.where(period_filter(periods))
        return df.drop("month")

    def write_bar_state(self, state: DataFrame, replace_all: bool = False) -> None:
        """Replace the (year, month) folders present in ``state``, whose rows must be dealt by month and symbol."""
        (
            state.withColumn("month", F.month("date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .partitionBy("year", "month")
            .parquet(self.path(BAR_STATE))
        )

    # Versioned dimensions --------------------------------------------------

    def _versions(self, name: str, schema: StructType) -> DataFrame | None:
        return self._read(name, _with_version(schema))

    def current_version(self, name: str, schema: StructType, below: int | None = None) -> int | None:
        """The highest written version (below ``below`` if given), from the file listing alone.

        The version folders are read off the table's file index, so no data
        is scanned and no job runs.
        """
        df = self._versions(name, schema)
        if df is None:
            return None
        versions = {int(m.group(1)) for m in (_VERSION_DIR.search(p) for p in df.inputFiles()) if m}
        if below is not None:
            versions = {v for v in versions if v < below}
        return max(versions) if versions else None

    def _current(self, name: str, schema: StructType, below: int | None = None) -> DataFrame:
        v = self.current_version(name, schema, below)
        if v is None:
            return self._empty(schema)
        df = self._versions(name, schema)
        return df.where(F.col("version") == F.lit(v)).drop("version")

    def _write_version(self, name: str, df: DataFrame, version: int) -> None:
        (
            df.withColumn("version", F.lit(version).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(self.path(name))
        )

    def tickers(self, below: int | None = None) -> DataFrame:
        """The current ticker dimension (or the latest version below ``below``)."""
        return self._current(TICKERS, schemas.DIM_TICKERS, below).select(*schemas.TICKER_COLUMNS)

    def write_tickers(self, tickers: DataFrame, version: int) -> None:
        self._write_version(TICKERS, tickers.select(*schemas.TICKER_COLUMNS), version)

    def calendar(self, below: int | None = None) -> DataFrame:
        return self._current(CALENDAR, schemas.DIMTIME, below).select(*schemas.CALENDAR_COLUMNS)

    def write_calendar(self, calendar: DataFrame, version: int) -> None:
        self._write_version(CALENDAR, calendar.select(*schemas.CALENDAR_COLUMNS).coalesce(1), version)

    # Run outputs -----------------------------------------------------------

    def write_quarantine(self, rows: DataFrame, run_label: str) -> None:
        rows.write.mode("overwrite").parquet(self.path("quarantine", f"run={run_label}"))

    def repeated_keys(self, keys: DataFrame, run_label: str) -> DataFrame:
        """Store the keys that a response holds twice with different values.

        They are few. Read back from a file, Spark knows that, and need not
        shuffle all landed rows to find theirs.
        """
        self.write_report("repeated_keys", keys.where("is_dup"), run_label)
        return self.report("repeated_keys", run_label)

    def quarantine(self, run_label: str) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine", f"run={run_label}"))

    def write_report(self, name: str, df: DataFrame, run_label: str) -> None:
        df.write.mode("overwrite").parquet(self.path("reports", name, f"run={run_label}"))

    def report(self, name: str, run_label: str) -> DataFrame:
        return self.spark.read.parquet(self.path("reports", name, f"run={run_label}"))

    def staged(self, name: str, run_label: str) -> DataFrame | None:
        """A table that a run stored before its first write, if the run got that far."""
        done = self._read(join_path("runs", f"run={run_label}", "complete"), StructType([StructField("done", LongType())]))
        if done is None or done.isEmpty():
            return None
        return self.staged_table(run_label, name)

    def staged_table(self, run_label: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("runs", f"run={run_label}", name))

    def stage_table(self, run_label: str, name: str, df: DataFrame) -> None:
        """Store one of the tables that a run is about to write."""
        df.write.mode("overwrite").parquet(self.path("runs", f"run={run_label}", name))

    def stage(self, run_label: str, tables: dict[str, DataFrame]) -> None:
        """Store the tables that a run still has to, and mark all of them complete."""
        for name, df in tables.items():
            self.stage_table(run_label, name, df)
        done = self.spark.createDataFrame([(1,)], "done long")
        done.write.mode("overwrite").parquet(self.path("runs", f"run={run_label}", "complete"))

    def write_metrics(self, name: str, df: DataFrame, run_label: str) -> None:
        """Add one run's metrics to a metrics table; repeating the run replaces them."""
        df.write.mode("overwrite").parquet(self.path("metrics", name, f"run={run_label}"))

    def metrics(self, name: str, run_label: str | None = None) -> DataFrame:
        """One run's metrics, or those of all runs with their label as ``run``."""
        return self.spark.read.parquet(self.path("metrics", name, *([f"run={run_label}"] if run_label else [])))

    def write_examples(self, name: str, df: DataFrame, run_label: str) -> None:
        """Store training examples by their ``part``, so that each part is read without the others."""
        df.write.mode("overwrite").partitionBy("part").parquet(self.path("examples", name, f"run={run_label}"))

    def examples(self, name: str, run_label: str, part: str | None = None) -> DataFrame:
        """One run's training examples, or those of one part."""
        df = self.spark.read.parquet(self.path("examples", name, f"run={run_label}"))
        return df if part is None else df.where(F.col("part") == part)

    # Creation --------------------------------------------------------------

    def create(self, version: int, reset: bool = False) -> None:
        """Create the three tables and seed the default calendar.

        With ``reset`` false an existing table is kept (create if missing);
        with ``reset`` true all three start over.
        """
        mode = "overwrite" if reset else "ignore"
        (
            self._empty(self._layout())
            .write.mode(mode)
            .option("partitionOverwriteMode", "static")
            .partitionBy("year", "month")
            .parquet(self.path(FACTS))
        )
        if reset or self.current_version(TICKERS, schemas.DIM_TICKERS) is None:
            empty = self._empty(_with_version(schemas.DIM_TICKERS))
            (
                empty.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("version")
                .parquet(self.path(TICKERS))
            )
        if reset or self.current_version(CALENDAR, schemas.DIMTIME) is None:
            empty = self._empty(_with_version(schemas.DIMTIME))
            (
                empty.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("version")
                .parquet(self.path(CALENDAR))
            )
            self.write_calendar(default_calendar(self.spark), version)


def extend_calendar(spark: SparkSession, calendar: DataFrame, through) -> DataFrame:
    """The calendar plus the days it lacks from its start up to ``through``.

    Existing rows are kept as they are; only missing days are added, so
    running it twice adds nothing.
    """
    from tickerlake.operators.merge import insert_missing

    start = calendar.agg(F.min("date").alias("s"))
    through_col = through if isinstance(through, Column) else F.lit(through).cast("date")
    first = F.coalesce(F.col("s"), through_col)
    days = start.select(F.explode(F.sequence(first, F.greatest(first, through_col))).alias("date")).where(
        F.col("date").isNotNull()
    )
    return insert_missing(calendar, calendar_attributes(days), ["date"])
