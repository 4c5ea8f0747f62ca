"""tickerlake: a Spark-native warehouse for daily market bars.

The library loads raw provider responses into a year-partitioned star schema
(``fact_ohlcv`` with ``dim_tickers`` and ``dimtime``), checks their integrity,
applies repeatable upserts, answers latest-price, as-of, top-k and coverage
queries, and audits logs of machine-written SQL against a read-only policy.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; the modules under :mod:`tickerlake.jobs` compose them into
jobs that read the landing tables from a folder.
"""

__version__ = "0.1.0"
