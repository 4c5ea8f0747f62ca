"""How often logged SQL gives the right answer (questions and statements are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests import rows
from tickerlake import schemas
from tickerlake.operators import load
from tickerlake.plans import sql_accuracy
from tickerlake.session import new_run_dir

LOOKUP = "SELECT close_price FROM fact_ohlcv WHERE symbol = 'AA' AND date < '{}' ORDER BY date DESC LIMIT 1"
ASKED = "What was the close of AA before 2026-03-03?"


def test_each_status(spark):
    landed = [rows.bar("AA", f"2026-03-0{day}", 1, 9, 1, day + 0.12345, 5) for day in (1, 2, 3)]
    universe = rows.universe(spark, [("AA", "A")])
    facts = load.load_facts(rows.deliveries(spark, landed), universe)
    tables = {"fact_ohlcv": facts, "dim_tickers": load.ticker_dimension(facts, universe, dt.datetime(2026, 3, 4))}
    second, none = Decimal("2.1235"), None
    cases = [
        (ASKED, LOOKUP.format("2026-03-03"), second, "right"),
        (ASKED + " Thanks", f"```sql\n{LOOKUP.format('2026-03-03').lower().replace('aa', 'AA')};\n```", second, "right"),
        (ASKED, LOOKUP.format("2026-03-09"), Decimal("3.1235"), "wrong"),
        (ASKED, LOOKUP.format("2026-03-03").replace("'AA'", "'aa'"), none, "wrong"),
        (ASKED, LOOKUP.format("2026-03-33"), none, "failed"),
        (ASKED, "SELECT max(close_price) AS \"it's CURRENT_DATE\" FROM fact_ohlcv WHERE date < CURRENT_DATE - 1 LIMIT 1", second, "right"),
        (ASKED, "SELECT close_price, date FROM fact_ohlcv WHERE date = '2026-03-02' LIMIT 1", none, "wrong"),
        (ASKED, "SELECT close_price FROM fact_ohlcv LIMIT 5", none, "wrong"),
        (ASKED, "SELECT no_such_column FROM fact_ohlcv LIMIT 5", none, "failed"),
        (ASKED, "DELETE FROM fact_ohlcv", none, "rejected"),
        (ASKED, None, none, "rejected"),
        ("What was the close of ZZ before 2026-03-03?", "SELECT sector, sector FROM dim_tickers", none, "right"),
        ("What was the close of ZZ before 2026-03-03?", "SELECT symbol FROM dim_tickers", none, "wrong"),
        ("What was the close of AA before 2026-03-01?", LOOKUP.format("2026-03-01"), none, "right"),
    ]
    other = ["What was the close of AA before 2026-02-30?", "what was the close of AA before 2026-03-03?", "Which ticker is best?"]
    logged = [(k, dt.datetime(2026, 3, 4, 9), question, text) for k, (question, text, _, _) in enumerate(cases)]
    logged += [(100 + k, dt.datetime(2026, 3, 4), question, "SELECT symbol FROM dim_tickers") for k, question in enumerate(other)]
    statements = spark.createDataFrame(logged + logged[:3], schemas.SQL_STATEMENTS)
    found = sql_accuracy.answer_accuracy(statements, tables, new_run_dir(spark, "test-accuracy") + "/results").collect()
    assert sorted((r.stmt_id, r.given_close, r.status) for r in found) == [(k, given, status) for k, (_, _, given, status) in enumerate(cases)]
