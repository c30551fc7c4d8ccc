"""Withdrawing a source file, and the reports that follow prices from load to load, on invented rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pricemart.plans import models as M
from pricemart.plans import reports as R
from pricemart.tables import BRONZE_SCHEMA


def _row(file, load, station, day, price):
    """An invented survey line of a station."""
    known = {"state": "SP", "city": "CAMPINAS", "tax_id": f"{station:014d}", "product": "GNV", "observed_on": f"{day:02d}/01/2024", "sale_price": price}
    return tuple(known.get(c) for c in BRONZE_SCHEMA.fieldNames()[:-2]) + (file, dt.datetime(2024, 2, load))


ROWS = [
    _row("a.csv", 1, 1, 1, "5,00"), _row("a.csv", 1, 2, 1, "6,00"), _row("a.csv", 1, 3, 1, "7,00"),
    _row("b.csv", 2, 1, 1, "5,00"),  # the same price again
    _row("b.csv", 2, 2, 1, "x"),  # hides the sound row before
    _row("b.csv", 2, 4, 1, "8,00"), _row("b.csv", 2, 5, 8, ""),
]


def _changes(found):
    return {int(r.tax_id): (r.outcome, r.old_price, r.new_price, r.new_source_file) for r in found.collect()}


def test_medians_settle_with_the_last_change(spark):
    day = lambda n: dt.datetime(2024, 2, n)
    rows = ROWS + [_row("c.csv", 3, 6, 8, "4,00"), _row("d.csv", 4, 6, 8, "0"), _row("d.csv", 4, 2, 1, "6,50")]
    found = R.weekly_median_settling(M.stage_observations(spark.createDataFrame(rows * 2, BRONZE_SCHEMA)))
    got = {r.week.day: tuple(r)[3:] for r in found.collect()}
    price = lambda text: Decimal(text).quantize(Decimal("0.001"))
    # Week 1 holds 5 6 7, then 5 7 8, then 5 6.5 7 8; week 8 holds 4, then nothing.
    assert got == {1: (day(1), price("6"), 2, day(4), price("6.75")), 8: (day(3), price("4"), 1, day(4), None)}


def test_index_follows_matched_stations_only(spark):
    monday = lambda n: dt.date(2024, 1, 1) + dt.timedelta(7 * n)
    # Prices double from the first week to the third; a dear station joins and a cheap one leaves.
    rows = [(monday(0), 1, 2), (monday(0), 2, 4), (monday(0), 3, 1), (monday(2), 1, 4), (monday(2), 2, 8), (monday(2), 4, 90), (monday(3), 5, 7)]
    located = spark.createDataFrame([(w, "SP", None, str(s), Decimal(p)) for w, s, p in rows], "week date, state string, product string, tax_id string, sale_price decimal(10,3)")
    found = [tuple(r)[3:] for r in R.matched_station_price_index(located).orderBy("week").collect()]
    assert [r[:2] for r in found] == [(3, 0), (3, 2), (1, 0)]
    assert [r[2:] for r in found] == [pytest.approx(r) for r in ((1, 100), (2, 200), (1, 200))]


def test_moves_are_judged_by_earlier_ones(spark):
    # Ten quiet weeks, then a jump in two states and a fall in one; a move on the fence is typical.
    quiet = [0.01, 0.02] * 5
    moves = {"SP": [*quiet, 0.5], "RJ": [*quiet, 0.4], "MG": [*quiet, -0.3], "BA": [*quiet, 0.035], "RS": [*quiet[:7], 0.5]}
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(7 * n), state, "GNV", change) for state, held in moves.items() for n, change in enumerate(held)]
    found = R.atypical_weekly_moves(spark.createDataFrame(rows, "week date, state string, product string, weekly_change double")).collect()
    assert {(r.state, r.side, r.n_states) for r in found} == {("SP", "high", 2), ("RJ", "high", 2), ("MG", "low", 1)}
    assert {(r.low_fence, r.high_fence) for r in found} == {(Decimal("-0.0050000"), Decimal("0.0350000"))}
