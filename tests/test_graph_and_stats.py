"""Components, iterative trimming and approximate jobs against brute force."""

import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from pricemart.operators.graph import connected_components
from pricemart.plans import analytics as A
from pricemart.plans import jobs


def test_components_are_transitive(spark):
    pairs = [("c", "k1"), ("a", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), ("e", "k4")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "node string, key string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}


def test_station_groups_link_addresses_and_sites(spark):
    cols = "tax_id string, station_name string, street string, street_number string, district string, " \
           "postcode string, city string, state string, current_brand string, last_observed_on date"
    # Invented stations for the test.
    rows = [
        ("11111111000101", None, None, " 10 ", None, "01000-000", "A", "SP", None, None),
        ("22222222000102", None, None, "10", None, "01000000", "B", "SP", None, None),
        ("22222222000199", None, None, None, None, None, "B", "SP", None, None),
        ("33333333000103", None, None, "10", None, None, "C", "SP", None, None),
        ("44444444000104", None, None, "10", None, "01000-000", None, None, None, None),
    ]
    got = {r.tax_id: (r.group_id, r.group_size) for r in A.station_groups_by_address(spark.createDataFrame(rows, cols)).collect()}
    g = ("11111111000101", 4)
    assert got == {"11111111000101": g, "22222222000102": g, "22222222000199": g, "44444444000104": g,
                   "33333333000103": ("33333333000103", 1)}


def _robust(prices, k=3.0):
    kept, rounds = list(prices), 0
    while True:
        m = statistics.median(kept)
        mad = statistics.median([abs(p - m) for p in kept])
        if mad == 0:
            return m, len(kept), rounds
        nxt = [p for p in kept if abs(p - m) <= k * mad]
        if len(nxt) == len(kept):
            return m, len(kept), rounds
        kept, rounds = nxt, rounds + 1


def test_robust_median_matches_brute_force(spark, sf_small):
    loc = jobs.located(spark, sf_small)
    groups = defaultdict(list)
    for r in loc.select("week", "state", "product", (F.col("sale_price") * 1000).cast("bigint").alias("p")).collect():
        groups[(r.week, r.state, r.product)].append(r.p)
    got = {(r.week, r.state, r.product): r for r in A.robust_weekly_median(loc).collect()}
    assert len(got) == len(groups)
    for key, prices in groups.items():
        m, n, rounds = _robust(prices)
        row = got[key]
        assert abs(row.robust_median - m / 1000) < 1e-9 and row.n_kept == n
        assert row.n_dropped == len(prices) - n and row.rounds == rounds


def test_approximate_jobs_within_their_bounds(spark, sf_small):
    loc = jobs.located(spark, sf_small)
    exact = {(r.week, r.state, r.product): r.n for r in loc.groupBy("week", "state", "product").agg(
        F.countDistinct("tax_id").alias("n")).collect()}
    for r in A.approx_distinct_stations(loc).collect():
        assert abs(r.n_stations_est - exact[(r.week, r.state, r.product)]) <= 0.05 * exact[(r.week, r.state, r.product)]
    prices = defaultdict(list)
    for r in loc.select("week", "state", "product", "sale_price").collect():
        prices[(r.week, r.state, r.product)].append(r.sale_price)
    for r in A.approx_weekly_quantiles(loc).collect():
        ps = sorted(prices[(r.week, r.state, r.product)])
        n = len(ps)
        assert r.min_price <= r.p25_price <= r.median_price <= r.p75_price <= r.max_price
        for q, v in [(0.25, r.p25_price), (0.5, r.median_price), (0.75, r.p75_price)]:
            ranks = [i for i, p in enumerate(ps) if p == v]
            # Observed prices sit at whole ranks, so besides the sketch's 0.01 * n
            # error a value may lie up to one rank from the interpolated target.
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_summary_laws(spark, sf_small):
    s = jobs.summary(spark, sf_small)
    bad = s.where(~((F.col("min_price") <= F.col("p25_price")) & (F.col("p25_price") <= F.col("median_price"))
                    & (F.col("median_price") <= F.col("p75_price")) & (F.col("p75_price") <= F.col("max_price"))))
    assert bad.count() == 0
    assert s.agg(F.sum("n_observations")).first()[0] == jobs.located(spark, sf_small).count()
