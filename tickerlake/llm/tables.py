"""Helpers that the operators on texts share: per-text columns and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.words import slices
from tickerlake.session import new_run_dir, ship_package

Annotator = Callable[[pa.Array], Sequence[pa.Array]]

_TEXT = "__text"


def annotate_texts(
    docs: DataFrame,
    start: Callable[[], Annotator],
    fields: Sequence[T.StructField],
    text_col: str = "text",
    keep: Iterable[str] | None = None,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Append columns that depend on one text each, without a shuffle.

    ``start`` runs once per task and returns the function that turns an array
    of texts into one array per field. Texts arrive in slices of bounded size;
    nulls arrive as nulls. ``keep`` names the input columns to return (all by
    default); an input column with the name of a new one is replaced.
    """
    ship_package(docs.sparkSession)
    new = {field.name.lower() for field in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    # A kept text travels once: the same column is read and returned.
    shared = text_col in kept and docs.schema[text_col].dataType == T.StringType()
    place = kept.index(text_col) if shared else len(kept)
    source = docs.select(*[docs[c] for c in kept], *([] if shared else [docs[text_col].cast("string").alias(_TEXT)]))
    schema = T.StructType([*source.schema.fields[: len(kept)], *fields])
    names = schema.names
    sizes = {} if slice_bytes is None else {"size": slice_bytes}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotate = start()
        for batch in batches:
            texts = batch.column(place)
            for a, b in slices(texts, **sizes):
                columns = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                columns += annotate(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays(columns, names)
            del batch, texts, columns
            pa.default_memory_pool().release_unused()  # Spark reuses this process for later tasks

    return source.mapInArrow(run, schema)


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and return it as read back.

    What follows starts from files that every executor can read, so a lost
    executor never causes the work before to run again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_bucket(column: str, buckets: int):
    """crc32 of a column's text form, modulo ``buckets``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets
