"""Anomaly scores on hand-made prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricemart.plans.analytics import price_anomaly_model

WEEK = dt.date(2024, 1, 1)
SCHEMA = "observation_id string, tax_id string, product string, state string, week date, observed_on date, sale_price decimal(10,3)"


def test_own_history_or_the_states_week(spark):
    prices = {
        "steady": ["5.000"] * 6 + ["5.020", "5.100"],  # no spread of its own: one cent counts
        "new": ["9.000"],  # too little history: the state's week decides
        "newer": ["5.000"],
    }
    rows = [
        (f"{station}-{i}", station, product, "SP", WEEK, WEEK, Decimal(price))
        for product in ("GASOLINA", None)
        for station, own in prices.items()
        for i, price in enumerate(own)
    ]
    found = price_anomaly_model(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert sorted({r.observation_id for r in found if r.is_anomaly}) == ["new-0", "steady-7"]
    assert sum(r.is_anomaly for r in found) == 4  # the NULL product is a group like any other
    by_id = {r.observation_id: r for r in found if r["product"] == "GASOLINA"}
    assert (by_id["steady-6"].n_history, by_id["steady-6"].typical_price, by_id["steady-6"].score) == (8, Decimal("5.000"), 2.0)
    assert (by_id["new-0"].n_history, by_id["new-0"].typical_price) == (1, Decimal("5.000"))
