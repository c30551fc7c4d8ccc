"""The price forecast and regional brand shares against plain Python."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from pricemart.plans import analytics as A


def test_forecast_continues_the_line_through_recent_weeks(spark):
    start = date(2024, 1, 1)
    # Ten weeks with a gap of one: only the last eight observed ones count.
    weeks = [0, 1, 2, 3, 5, 6, 7, 8, 9, 10]
    prices = [9.0, 9.5, 5.1, 5.15, 5.3, 5.2, 5.42, 5.5, 5.45, 5.61]
    rows = [("SP", "GASOLINA", start + timedelta(weeks=w), Decimal(str(p))) for w, p in zip(weeks, prices)]
    rows += [("RJ", "ETANOL", start, Decimal("3.999")), (None, "ETANOL", start, Decimal("4.1"))]
    summary = spark.createDataFrame(rows, "state string, product string, week date, median_price decimal(10,3)")
    found = {(r.state, r.product): r for r in A.next_week_price_forecast(summary).collect()}
    slope, level = np.polyfit(weeks[-8:], prices[-8:], 1)
    r = found["SP", "GASOLINA"]
    assert (r.last_week, r.forecast_week, r.n_weeks_used) == (start + timedelta(weeks=10), start + timedelta(weeks=11), 8)
    assert r.last_median == Decimal("5.610") and r.slope_per_week == pytest.approx(slope)
    assert r.forecast_median == pytest.approx(level + 11 * slope, abs=0.0006)
    # One week gives no line: its median stays.
    assert [(found[k].forecast_median, found[k].slope_per_week) for k in (("RJ", "ETANOL"), (None, "ETANOL"))] == [(3.999, 0.0), (4.1, 0.0)]


def test_brands_with_a_tenth_of_their_region(spark):
    held = {("SE", "A"): 17, ("SE", "B"): 2, ("SE", "C"): 1, (None, "A"): 1, (None, None): 3}
    rows = [key for key, n in held.items() for _ in range(n)]
    found = A.approx_brand_heavy_hitters(spark.createDataFrame(rows, "region string, brand string")).collect()
    assert {(r.region, r.brand): r.share_est for r in found} == {("SE", "A"): 0.85, ("SE", "B"): 0.1, (None, "A"): 0.25, (None, None): 0.75}
