"""The load against a row-by-row Python implementation on random, collision-heavy rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random

import pytest

from tests import rows as R
from tickerlake.operators import load

D = decimal.Decimal
Q = D("0.0001")


def _price(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = D(repr(x)).quantize(Q, rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) <= D("99999999.9999") else None


def _volume(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = int(D(repr(x)).quantize(D(1), rounding=decimal.ROUND_HALF_EVEN))
    return v if -(2**63) <= v < 2**63 else None


def _volatility(h, lo, c):
    if c == 0:
        return None
    v = ((h - lo) / c).quantize(Q, rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) <= D("9999.9999") else None


def brute_force(landed, universe):
    known = {s for s, _ in universe}
    rejected, valid = [], []
    for row in landed:
        did, fetched, symbol, date_, datetime_, o, h, lo, c, v = row
        day = date_ or (datetime_.date() if datetime_ else None)
        raw = (o, h, lo, c, v)
        if any(x is None or math.isnan(x) for x in raw):
            rejected.append((did, fetched, symbol, day, "incomplete"))
            continue
        if day is None:
            rejected.append((did, fetched, symbol, day, "no_date"))
            continue
        if symbol not in known:
            rejected.append((did, fetched, symbol, day, "unknown_symbol"))
            continue
        po, ph, pl, pc = (_price(x) for x in (o, h, lo, c))
        pv = _volume(v)
        open_value = po if po is not None else o
        volume_value = pv if pv is not None else v
        if open_value < 0 or volume_value < 0:
            rejected.append((did, fetched, symbol, day, "negative"))
        elif None in (po, ph, pl, pc, pv):
            rejected.append((did, fetched, symbol, day, "overflow"))
        elif pc == 0:
            rejected.append((did, fetched, symbol, day, "zero_close"))
        else:
            valid.append((did, fetched, symbol, day, (po, ph, pl, pc, pv)))
    by_key = {}
    for did, fetched, symbol, day, values in valid:
        by_key.setdefault((symbol, day), []).append((fetched, did, values))
    facts = {}
    for key, versions in by_key.items():
        top = max((f, d) for f, d, _ in versions)
        winners = [(d, vals) for f, d, vals in versions if (f, d) == top]
        if len({vals for _, vals in winners}) > 1:
            for did, fetched, symbol, day, _ in valid:
                if (symbol, day) == key and did == top[1] and fetched == top[0]:
                    rejected.append((did, fetched, symbol, day, "duplicate_key"))
            continue
        po, ph, pl, pc, pv = winners[0][1]
        facts[key] = (po, ph, pl, pc, pv, pc, _volatility(ph, pl, pc), key[1].year)
    return facts, rejected


def random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    symbols = ["AAA", "BBB", "CCC-USD", "ZZZ"]
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    fetch_of = {did: dt.datetime(2024, 1, 10, 18, 0) + dt.timedelta(hours=rnd.randint(0, 3)) for did in range(1, 9)}
    specials = [float("nan"), None, -1.0, 0.0, 1e8, 2.00005, 1e-6, float("inf")]
    out = []
    for _ in range(n):
        if out and rnd.random() < 0.15:
            out.append(rnd.choice(out))
            continue
        day = rnd.choice(days)
        use_datetime = rnd.random() < 0.2
        no_date = rnd.random() < 0.03
        vals = [round(rnd.uniform(1, 50), rnd.choice([2, 4, 6])) for _ in range(5)]
        if rnd.random() < 0.25:
            vals[rnd.randrange(5)] = rnd.choice(specials)
        if rnd.random() < 0.2:
            vals = [1.5, 2.5, 1.0, 2.0, rnd.choice([10.0, 10.5, 11.5])]
        did = rnd.randint(1, 8)
        out.append(
            (
                did,
                fetch_of[did],
                rnd.choice(symbols),
                None if (use_datetime or no_date) else day,
                None if no_date or not use_datetime else dt.datetime(day.year, day.month, day.day, rnd.randint(0, 23)),
                *vals,
            )
        )
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_load_matches_brute_force(spark, seed):
    landed = random_rows(seed)
    universe = [("AAA", "Alpha"), ("BBB", "Beta"), ("CCC-USD", "Coin")]
    want_facts, want_rejected = brute_force(landed, universe)
    result = load.load_bars(R.deliveries(spark, landed), R.universe(spark, universe))
    got_facts = {
        (r.symbol, r.date): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.adj_close, r.volatility, r.year)
        for r in result.facts.collect()
    }
    assert got_facts == want_facts
    got_rejected = [tuple(r) for r in result.quarantine.collect()]
    assert sorted(got_rejected, key=_order) == sorted(want_rejected, key=_order)


def _order(t):
    return tuple((x is None, str(x)) for x in t)
