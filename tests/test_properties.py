"""Random dirty bronze rows: Spark models equal the DuckDB statements and do
not depend on partitioning."""

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import normalise
from pricemart.plans import duckdb_sql as Q
from pricemart.plans import models as M
from pricemart.tables import BRONZE_SCHEMA

NBSP = " "

# Invented station ids, cities and prices for the generated rows.
tax_ids = st.sampled_from(
    ["11111111000111", "11.111.111/0001-11", " 22222222000122" + NBSP, "2222222200012", None, "33333333000133"]
)
cities = st.sampled_from(["são  paulo", "SÃO PAULO" + NBSP, "NITERÓI", "rio\tclaro", None])
states = st.sampled_from(["SP", "RJ", "SP ", "XX", None])
products = st.sampled_from(["GASOLINA", " gasolina", "ETANOL", "GNV", None])
dates = st.sampled_from(["01/01/2024", "1/1/2024", "07/01/2024", " 15/01/2024", "16/1/2024", None])
prices = st.sampled_from(["5,50", "5,501", "5.49", "0", "-3,79", "1.234,56", "N/D", "", None, "6,1"])
purchases = st.sampled_from([None, None, "5,20", "0", "6,00"])
units = st.sampled_from(["R$/litro", "R$ / litro", "r$ /m³", None])
brands = st.sampled_from(["ALFA", " beta", "BRANCA", None])
files = st.sampled_from([("a.csv", dt.datetime(2024, 2, 1)), ("b.csv", dt.datetime(2024, 2, 2))])

rows = st.lists(
    st.tuples(states, cities, tax_ids, products, dates, prices, purchases, units, brands, files),
    min_size=1,
    max_size=40,
)


def _bronze_rows(generated):
    out = []
    for state, city, tax, product, date, price, purchase, unit, brand, (file, loaded) in generated:
        out.append(("SE", state, city, "Posto", tax, "Rua", "1", None, "Centro", "01000-000", product, date, price,
                    purchase, unit, brand, file, loaded))
    return out


def _duck(rows_):
    names = BRONZE_SCHEMA.fieldNames()
    table = pa.table({n: [r[i] for r in rows_] for i, n in enumerate(names)})
    states_table = pa.table({"state": ["SP", "RJ"], "state_name": ["São Paulo", "Rio"], "region": ["Sudeste", "Sudeste"]})
    con = duckdb.connect()
    con.register("fuel_obs", table)
    con.register("state_lookup", states_table)
    return con


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_models_agree_with_sql_and_ignore_partitioning(spark, generated):
    data = _bronze_rows(generated)
    bronze = spark.createDataFrame(data, BRONZE_SCHEMA)
    lookup = spark.createDataFrame(
        [("SP", "São Paulo", "Sudeste"), ("RJ", "Rio", "Sudeste")], "state string, state_name string, region string"
    )
    con = _duck(data)
    valid = M.validate_observations(M.stage_observations(bronze))
    summary = M.weekly_summary(M.located_facts(valid, lookup))
    assert normalise(map(tuple, valid.collect())) == normalise(con.sql(Q.VALIDATE_OBSERVATIONS_SQL).fetchall())
    assert normalise(map(tuple, summary.collect())) == normalise(con.sql(Q.WEEKLY_SUMMARY_SQL).fetchall())
    shuffled = spark.createDataFrame(list(reversed(data)), BRONZE_SCHEMA).repartition(5)
    again = M.validate_observations(M.stage_observations(shuffled))
    assert normalise(map(tuple, again.collect())) == normalise(map(tuple, valid.collect()))
    for r in summary.collect():
        assert r.min_price <= r.p25_price <= r.median_price <= r.p75_price <= r.max_price
