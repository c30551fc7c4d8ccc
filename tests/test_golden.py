"""A hand-computed case: two files, duplicates, a correction, invalid rows."""

import datetime as dt
from decimal import Decimal

import pytest

from pricemart.operators import quality as Q
from pricemart.plans import models as M
from pricemart.tables import BRONZE_SCHEMA

NBSP = " "
T_A = dt.datetime(2024, 2, 1, 9, 0)
T_B = dt.datetime(2024, 2, 2, 9, 0)


def _row(file, state, city, tax, product, date, sale, purchase, unit, brand, region="SE"):
    loaded = T_A if file == "a.csv" else T_B
    return (region, state, city, "Posto", tax, "Rua A", "10", None, "Centro", "01000-000", product, date, sale,
            purchase, unit, brand, file, loaded)


# Invented survey rows for the test: two files, duplicates, a correction, bad values.
ROWS = [
    _row("a.csv", "SP", "SÃO PAULO", "11111111000111", "GASOLINA", "01/01/2024", "5,50", None, "R$/litro", "ALFA"),
    _row("a.csv", "SP", " são   paulo ", " 22222222000122 ", "gasolina", "07/01/2024", "5,102", "5,20", "R$/litro", "beta"),
    _row("a.csv", "SP", " são   paulo ", " 22222222000122 ", "gasolina", "07/01/2024", "5,102", "5,20", "R$/litro", "beta"),
    _row("a.csv", "RJ", "NITERÓI", "33333333000133", "GNV", "02/01/2024", "4,50", None, "R$/m³", "BRANCA"),
    _row("a.csv", "RJ", "NITERÓI", "33333333000133", "GNV", "03/01/2024", "4,60", "0", "R$/m³", "BRANCA"),
    _row("a.csv", "SP", "SÃO PAULO", "1111111100011", "GASOLINA", "02/01/2024", "5,30", None, "R$/litro", "ALFA"),
    _row("b.csv", "SP", "SÃO PAULO" + NBSP, "11.111.111/0001-11", "GASOLINA", "1/1/2024", "5,001", "4,50", "R$ / litro", "ALFA"),
    _row("b.csv", "RJ", "NITERÓI", "33333333000133", "GNV", "02/01/2024", "0", None, "R$ / m³", "BRANCA"),
    _row("b.csv", "SP", "SÃO PAULO", "11111111000111", "GASOLINA", "15/01/2024", "5,50", None, "R$ / litro", "GAMA"),
    _row("b.csv", "SP", "SÃO PAULO", "22222222000122", "ETANOL", "16/01/2024", "1.234,56", None, "R$ / litro", "BETA"),
    _row("b.csv", "SP", "SÃO PAULO", "22222222000122", "ETANOL", "17/01/2024", "-3,79", None, "R$ / litro", "BETA"),
]


@pytest.fixture(scope="module")
def layers(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    states = spark.createDataFrame([("SP", "São Paulo", "Sudeste"), ("RJ", "Rio de Janeiro", "Sudeste")],
                                   "state string, state_name string, region string")
    staged = M.stage_observations(bronze)
    valid = M.validate_observations(staged)
    return staged, valid, states


def test_counts_and_units(layers):
    staged, valid, states = layers
    assert staged.count() == 11
    assert valid.count() == 4
    assert M.dim_location(valid, states).count() == 2
    assert {r.product: r.unit for r in M.dim_product(valid).collect()} == {
        "GASOLINA": "R$ / LITRO", "GNV": "R$ / M³"}
    current = {r.tax_id: r.current_brand for r in M.dim_station(valid).collect()}
    assert current["11111111000111"] == "GAMA"


def test_margins_and_keys(layers):
    _, valid, _ = layers
    fact = {r.observed_on.isoformat() + r.tax_id: r for r in M.fact_price(valid).collect()}
    row2 = fact["2024-01-0722222222000122"]
    assert (row2.gross_margin, row2.margin_ratio) == (Decimal("-0.098"), -0.0188)
    row7 = fact["2024-01-0111111111000111"]
    assert (row7.gross_margin, row7.margin_ratio) == (Decimal("0.501"), 0.1113)
    assert row7.observation_id == "8aa4a71c798ac0c77006e1fc77bebdde"
    assert row7.location_id == "efc456491b80708b102381d42db99eb6"
    assert fact["2024-01-0333333333000133"].gross_margin is None


def test_weekly_summary_truncates_quartiles(layers):
    _, valid, states = layers
    rows = {(r.week.isoformat(), r.state, r.product): r for r in M.weekly_summary(M.located_facts(valid, states)).collect()}
    sp = rows[("2024-01-01", "SP", "GASOLINA")]
    assert (sp.n_observations, sp.median_price, sp.p25_price, sp.p75_price) == (
        2, Decimal("5.051"), Decimal("5.026"), Decimal("5.076"))
    assert sp.weekly_change is None
    later = rows[("2024-01-15", "SP", "GASOLINA")]
    assert later.weekly_change == 0.0889
    assert rows[("2024-01-01", "RJ", "GNV")].median_price == Decimal("4.600")


def test_warning_checks(layers):
    staged, valid, _ = layers
    share = Q.negative_margin_share(valid).collect()
    assert [tuple(r) for r in share] == [(2, 1, 0.5)]
    rate = Q.exclusion_rate(staged, valid).collect()
    assert [tuple(r) for r in rate] == [(11, 4, 7, 0.6364)]


def test_price_range_bounds_pass_and_outliers_fail(spark, layers):
    _, valid, _ = layers
    fact = M.fact_price(valid)
    assert Q.price_range_violations(fact).count() == 0
    high = fact.limit(1).withColumn("sale_price", fact.sale_price * 0 + Decimal("99.000"))
    assert Q.price_range_violations(high).count() == 1
    edge = fact.limit(1).withColumn("sale_price", fact.sale_price * 0 + Decimal("25.000"))
    assert Q.price_range_violations(edge).count() == 0


def test_bad_date_fails_strictly_and_is_null_leniently(spark):
    rows = [_row("a.csv", "SP", "X", "11111111000111", "GNV", "31/02/2024", "5,0", None, "R$/m³", "A")]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    with pytest.raises(Exception):
        M.stage_observations(bronze).collect()
    assert M.stage_observations(bronze, strict_dates=False).first().observed_on is None


def test_result_independent_of_partitioning(spark, layers):
    _, valid, states = layers
    bronze = spark.createDataFrame(ROWS * 3, BRONZE_SCHEMA)
    a = M.validate_observations(M.stage_observations(bronze.repartition(7))).collect()
    b = M.validate_observations(M.stage_observations(bronze.coalesce(1))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == sorted(map(tuple, valid.collect()))


def test_error_blocks_publication_and_keeps_earlier_marts(spark):
    import tempfile

    from pricemart.plans import marts as P

    states = spark.createDataFrame([("SP", "São Paulo", "Sudeste"), ("RJ", "Rio de Janeiro", "Sudeste")],
                                   "state string, state_name string, region string")
    target = tempfile.mkdtemp(prefix="pricemart-marts-test-")
    good = P.build_and_check_marts(spark, spark.createDataFrame(ROWS, BRONZE_SCHEMA), states, target)
    assert good.published
    before = P.read_mart(spark, target, "fact_price").count()
    # Made-up injected price far outside the plausible range.
    bad_rows = ROWS + [_row("b.csv", "SP", "SÃO PAULO", "44444444000144", "GASOLINA", "20/01/2024", "99,000", None,
                            "R$ / litro", "ALFA")]
    bad = P.build_and_check_marts(spark, spark.createDataFrame(bad_rows, BRONZE_SCHEMA), states, target)
    assert not bad.published
    report = {(r.model, r.check): (r.failures, r.status) for r in bad.report.collect()}
    assert report[("fact_price", "price_range")] == (1, "error")
    assert report[("staged", "exclusion_rate")][1] == "warn"
    assert len(report) == 29
    assert P.read_mart(spark, target, "fact_price").count() == before
