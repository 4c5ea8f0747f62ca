"""The warehouse description for query writers: typed column lists and ordered samples."""

from __future__ import annotations

import json

from tickerlake.jobs import lookups


def test_columns_and_samples_in_key_order(spark, sf0001):
    info = {r.table_name: r for r in lookups.warehouse_table_info(spark, sf0001).collect()}
    assert set(info) == {"dim_tickers", "dimtime", "fact_ohlcv"}
    assert info["fact_ohlcv"].columns == (
        "symbol string, date date, open_price decimal(12,4), high_price decimal(12,4), low_price decimal(12,4), "
        "close_price decimal(12,4), volume bigint, adj_close decimal(12,4), volatility decimal(8,4)"
    )
    assert info["dim_tickers"].columns.endswith("avg_volume bigint, created_at timestamp_ntz")
    assert info["dimtime"].columns.startswith("date date, year int, month int")
    days = [json.loads(s)["date"] for s in info["dimtime"].samples]
    assert days == ["2020-01-01", "2020-01-02", "2020-01-03"]
    facts = [(json.loads(s)["symbol"], json.loads(s)["date"]) for s in info["fact_ohlcv"].samples]
    assert len(facts) == 3 and facts == sorted(facts)
    assert all(len(r.samples) == 3 for r in info.values()) or len(info["dim_tickers"].samples) < 3
