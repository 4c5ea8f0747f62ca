"""Fact and sector merges on hand-built rows (made up for the tests)."""

from __future__ import annotations

import pytest

from tests import rows as R
from tickerlake import schemas
from tickerlake.operators import load, merge


def test_fact_upsert_rejects_a_batch_with_a_repeated_key(spark):
    facts = load.load_facts(R.deliveries(spark, [R.bar("NVDA", "2024-02-28", 1, 2, 1, 1.5, 10)]), R.universe(spark, R.DEFAULT_UNIVERSE))
    batch = facts.unionByName(facts)
    with pytest.raises(merge.DuplicateKeyError):
        merge.fact_upsert(facts, batch)


def test_fact_upsert_replaces_matches_inserts_new_and_is_idempotent(spark):
    u = R.universe(spark, R.DEFAULT_UNIVERSE)
    old = load.load_facts(R.deliveries(spark, [R.bar("NVDA", "2024-02-28", 1, 2, 1, 1.5, 10), R.bar("NVDA", "2024-02-29", 1, 2, 1, 1.5, 10)]), u)
    new = load.load_facts(R.deliveries(spark, [R.bar("NVDA", "2024-02-29", 1, 3, 1, 2.5, 20), R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.5, 30)]), u)
    once = merge.fact_upsert(old, new)
    twice = merge.fact_upsert(once, new)
    got = {r.date.isoformat(): (r.close_price, r.volume, str(r.volatility)) for r in once.collect()}
    assert got == {"2024-02-28": (1.5, 10, "0.6667"), "2024-02-29": (2.5, 20, "0.8000"), "2024-03-01": (1.5, 30, "0.6667")}
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_sector_merge_latest_wins_ties_trim_null_and_length(spark):
    dim = load.ticker_dimension(
        load.load_facts(
            R.deliveries(spark, [R.bar(s, "2024-02-28", 1, 2, 1, 1.5, 10) for s in ("AAPL", "MSFT", "NVDA", "SPY", "BTC-USD")]),
            R.universe(spark, R.DEFAULT_UNIVERSE),
        ),
        R.universe(spark, R.DEFAULT_UNIVERSE),
        R.ts("2024-03-01 00:00:00"),
    )
    long_name = "X" * 51
    assignments = spark.createDataFrame(
        [
            ("AAPL", " Technology ", R.ts("2024-01-01 00:00:00")),
            ("AAPL", "Old", R.ts("2023-01-01 00:00:00")),
            ("MSFT", "technology", R.ts("2024-01-01 00:00:00")),
            ("MSFT", "Software", R.ts("2024-01-01 00:00:00")),
            ("MSFT", None, R.ts("2024-01-01 00:00:00")),
            ("NVDA", "Chips", R.ts("2023-01-01 00:00:00")),
            ("NVDA", None, R.ts("2024-01-01 00:00:00")),
            ("SPY", "Funds", R.ts("2023-01-01 00:00:00")),
            ("ZZZZ", "Nothing", R.ts("2024-01-01 00:00:00")),
        ],
        schemas.SECTOR_ASSIGNMENTS,
    )
    first, _ = merge.sector_merge(dim, assignments)
    later = spark.createDataFrame([("SPY", long_name, R.ts("2024-06-01 00:00:00"))], schemas.SECTOR_ASSIGNMENTS)
    merged, rejected = merge.sector_merge(first, later)
    got = {r.symbol: r.sector for r in merged.collect()}
    assert got == {"AAPL": "Technology", "MSFT": "Software", "NVDA": None, "SPY": "Funds", "BTC-USD": None}
    assert [(r.symbol, r.rule) for r in rejected.collect()] == [("SPY", "sector_too_long")]
