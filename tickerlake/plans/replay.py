"""Replayed upserts: apply landed responses to the warehouse batch by batch.

The warehouse keeps, per (symbol, date), the two aggregation buffers of the
load (see :mod:`tickerlake.operators.load`): the largest value tuple of the
newest response and, negated, its smallest. Merging a batch into that state
is a ``max`` per buffer, which is associative, commutative and idempotent.
Applying responses one by one, in any grouping, in any arrival order, or
twice, therefore yields the same table as one load of all responses, and a
late response with an older ``fetched_at`` never overrides a newer one.

Each application rewrites only the (year, month) folders its rows touch, in
the state table and in the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators import load
from tickerlake.plans.bar_state import key_state, merge_state, state_keys
from tickerlake.schemas import FACT_COLUMNS
from tickerlake.sources.warehouse import Warehouse, periods_of


def apply_responses(warehouse: Warehouse, responses: DataFrame, universe: DataFrame, run_label: str) -> list[int]:
    """Upsert a group of landed responses; returns the years rewritten.

    Quarantines this group's failing rows under ``run_label``. Stored bars
    that no response has ever delivered stay as they are. A month left without
    bars ends empty.

    The rows are read and classified once and kept for the steps that need them.
    Those of one period often lie in few files, so they are dealt over all tasks first.
    """
    classified = load.classify_rows(responses.repartition("delivery_id", "Date", "Datetime")).persist()
    try:
        return _apply_classified(warehouse, classified, universe, run_label)
    finally:
        classified.unpersist()


def _apply_classified(warehouse: Warehouse, classified: DataFrame, universe: DataFrame, run_label: str) -> list[int]:
    periods = periods_of(classified.where(F.col("row_rule").isNull()), "bar_date")
    schema = key_state(classified).schema
    old = warehouse.bar_state(schema, periods) if periods else None
    fresh = old is None or old.isEmpty()
    keys = load.resolve_keys(classified)
    if periods:
        # Folders are replaced when all rows are written, so the old ones can be read until then.
        warehouse.write_bar_state(merge_state(None if fresh else old, classified))
        stored = state_keys(warehouse.bar_state(schema, periods))
        keys = stored if fresh else keys
    warehouse.write_quarantine(load.quarantine(classified, warehouse.repeated_keys(keys, run_label), universe), run_label)
    if not periods:
        return []
    facts = load.facts_from_keys(stored, universe).select(*FACT_COLUMNS)
    others = warehouse.facts(periods)
    alone = fresh and others.isEmpty()
    if not alone:
        facts = facts.unionByName(others.join(stored.select("symbol", "date"), ["symbol", "date"], "left_anti"))
    warehouse.write_facts(facts, periods=periods, dealt=alone)
    return sorted({y for y, _ in periods})


def replay_in_groups(warehouse: Warehouse, deliveries: DataFrame, universe: DataFrame, group_col) -> list:
    """Apply the landed responses group by group, in ascending order of ``group_col``.

    ``group_col`` must be constant within a response (for example the fetch
    year), so that groups are consecutive runs of responses in fetch order.
    The handful of group values is collected to drive the sequence, with each
    group's first and last fetch time, so that a group reads only its own part
    of the landed rows.
    """
    tagged = deliveries.withColumn("_group", group_col)
    fetched = F.col("fetched_at")
    spans = tagged.groupBy("_group").agg(F.min(fetched).cast("string").alias("lo"), F.max(fetched).cast("string").alias("hi"))
    groups = sorted(spans.collect(), key=lambda r: r["_group"])
    for g in groups:
        in_span = fetched.between(F.lit(g["lo"]).cast("timestamp_ntz"), F.lit(g["hi"]).cast("timestamp_ntz"))
        rows = tagged.where(in_span & (F.col("_group") == F.lit(g["_group"]))).drop("_group")
        apply_responses(warehouse, rows, universe, f"group-{g['_group']}")
    return [g["_group"] for g in groups]
