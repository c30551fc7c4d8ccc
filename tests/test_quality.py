"""Every declared check sees a row that violates it."""

import datetime as dt
from decimal import Decimal

from pricemart.plans import marts as P


def test_all_checks_count_their_violations(spark):
    # Made-up models in which each check has something to find.
    day, price = dt.date(2024, 1, 1), Decimal("5.000")
    frame = lambda schema, *rows: spark.createDataFrame(list(rows), schema)
    models = P.Models(
        states=frame("state string", ("SP",), ("SP",), ("RJ",), (None,)),
        staged=frame("observed_on date", (None,), (None,), *[(day,)] * 8),
        validated=frame(
            "observation_id string, sale_price decimal(10,3), tax_id string, has_margin boolean, is_negative_margin boolean",
            ("a", price, "1", True, True), ("a", None, None, True, False), (None, None, None, False, False), (None, None, "1", False, False),
        ),
        dim_product=frame("product string, category string", ("GNV", "Gás veicular"), ("GNV", "other"), (None, None), ("ETANOL", "wrong")),
        dim_location=frame("location_id string, state string, city string, region string", ("l", "SP", None, None), ("l", "SP", None, "Sul"), (None, "RJ", "X", None)),
        dim_station=frame("tax_id string", ("1",), ("1",), ("2",), ("2",), (None,)),
        fact_price=frame(
            "observation_id string, tax_id string, product string, location_id string, observed_on date, sale_price decimal(10,3)",
            ("a", "9", "GNV", "l", day, Decimal("25.001")), ("a", "9", "none", "m", day, Decimal("0.499")), ("a", "1", None, None, day, Decimal("25")), (None, None, "none", None, day, None),
        ),
        weekly_summary=frame("week date, state string, product string, median_price decimal(10,3), n_observations bigint", (day, "SP", None, None, 1), (day, "SP", None, price, None), (day, "SP", "GNV", None, None)),
    )
    found = {(r.model, r.check): (r.failures, r.status) for r in P.quality_report(models).collect()}
    errors = {
        "states": {"not_null:state": 1, "unique:state": 1},
        "staged": {"not_null:observed_on": 2},
        "validated": {"not_null:observation_id": 2, "unique:observation_id": 1, "not_null:sale_price": 3, "not_null:tax_id": 2},
        "dim_product": {"not_null:product": 1, "unique:product": 1, "accepted:category": 2},
        "dim_location": {"not_null:location_id": 1, "unique:location_id": 1, "not_null:region": 2, "combination:state,city": 1},
        "dim_station": {"not_null:tax_id": 1, "unique:tax_id": 2},
        "fact_price": {
            "not_null:observation_id": 1, "unique:observation_id": 1, "not_null:sale_price": 1, "not_null:location_id": 2,
            "relationship:tax_id": 2, "relationship:product": 2, "relationship:location_id": 1, "price_range": 2,
        },
        "weekly_summary": {"not_null:median_price": 2, "not_null:n_observations": 2, "combination:week,state,product": 1},
    }
    expected = {(model, check): (n, "error") for model, checks in errors.items() for check, n in checks.items()}
    expected |= {("validated", "negative_margin_share"): (1, "warn"), ("staged", "exclusion_rate"): (1, "warn")}
    assert found == expected and len(found) == 29
