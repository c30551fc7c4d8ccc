"""Reports on small invented rows and against the tables they derive from."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pricemart import tables as TB
from pricemart.plans import analytics as A
from pricemart.plans import jobs
from pricemart.plans import models as M
from pricemart.plans import reports as R


def test_screen_and_rebranding_match_plain_loops(spark, sf_small):
    loc = jobs.located_once(spark, sf_small)
    summary, cities = M.weekly_summary(loc).collect(), A.city_weekly_summary(loc).collect()
    state = {(r.week, r.state, r.product): r for r in summary}
    weeks = defaultdict(dict)
    for c in cities:
        if c.n_observations >= 5:
            s = state[c.week, c.state, c.product]
            narrow = 2 * (c.p75_price - c.p25_price) < s.p75_price - s.p25_price
            weeks[c.state, c.city, c.product][c.week] = narrow and c.median_price > s.median_price
    want = {}
    for key, found in weeks.items():
        run = longest = 0
        for week in sorted(found):
            before = found.get(week - dt.timedelta(7), False)
            run = (run + 1 if before else 1) if found[week] else 0
            longest = max(longest, run)
        want[key] = (len(found), sum(found.values()), sum(found.values()) / len(found), longest)
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.low_competition_screen(spark, sf_small).collect()} == want

    runs, seen = defaultdict(list), defaultdict(list)
    for r in jobs.station_brand_history(spark, sf_small).collect():
        runs[r.tax_id].append((r.valid_from, r.valid_to, r.brand))
    for r in loc.collect():
        for i, (start, end, _) in enumerate(sorted(runs[r.tax_id])):
            if start <= r.observed_on <= end:
                seen[r.tax_id, i, r.product].append(r.sale_price - state[r.week, r.state, r.product].median_price)
    pairs = defaultdict(lambda: [0, [], []])
    for (station, i, product), diffs in seen.items():
        if later := seen.get((station, i + 1, product)):
            brands = [b for _, _, b in sorted(runs[station])]
            pair = pairs[brands[i], brands[i + 1], product]
            pair[0] += 1
            pair[1] += diffs
            pair[2] += later
    want = {k: (n, len(a), len(b), float(sum(a)) / len(a), float(sum(b)) / len(b)) for k, (n, a, b) in pairs.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.rebranding_price_effect(spark, sf_small).collect()} == want


def test_feed_documents_hold_the_feed(spark, tmp_path):
    # Invented weeks of two products, one without a name.
    rows = [(dt.date(2024, 1, 7 * w + 1), "SP", "Sudeste", p, 5, *[Decimal(w + k) for k in range(1, 6)], 0.1 * w) for w in (1, 0) for p in ("GNV", None)]
    kinds = "week date, state string, region string, product string, n_observations bigint, " + ", ".join(
        f"{c} decimal(10,3)" for c in M.SUMMARY_COLUMNS[5:10]) + ", weekly_change double"
    summary = spark.createDataFrame(rows, kinds)
    feed = R.summary_feed(summary)
    path = str(tmp_path / "feed")
    for _ in range(2):  # the second publication replaces the first
        R.publish_feed(feed, path)
    inner = feed.drop("state").schema.simpleString()
    documents = spark.read.schema(f"state string, products array<{inner}>").json(path)
    assert documents.count() == 1
    (text,) = [r.value for r in spark.read.text(path).collect()]
    assert all(text.count(f'"{name}":') >= 2 for name in feed.drop("state").columns)  # also where it is null
    assert sorted(documents.selectExpr("state", "inline(products)").collect(), key=str) == sorted(feed.collect(), key=str)
    assert all(r.latest_week == r.weeks[-1] == dt.date(2024, 1, 8) and len(r.weeks) == 2 for r in feed.collect())

    revised = summary.where("product IS NOT NULL OR week > '2024-01-01'").replace("Sudeste", "Sul", ["region"])
    assert R.summary_revisions(summary, summary).isEmpty()
    changes = {(r.week.day, r.product): r.change for r in R.summary_revisions(summary, revised).collect()}
    assert changes == {(1, "GNV"): "revised", (8, "GNV"): "revised", (8, None): "revised", (1, None): "removed"}
    assert {r.change for r in R.summary_revisions(revised, summary).collect()} == {"added", "revised"}


def test_revisions_equal_two_full_builds_but_gather_rows_once(spark, sf_small, monkeypatch):
    new = M.validate_observations(M.stage_observations(jobs.ingest_landed_files(spark, sf_small)))
    new = M.weekly_summary(M.located_facts(new, TB.read_states(spark, sf_small)))
    want = R.summary_revisions(jobs.summary(spark, sf_small), new).collect()
    gathered, gather = [], M.gather_observations
    monkeypatch.setattr(M, "gather_observations", lambda rows: gathered.append(1) or gather(rows))
    found = jobs.weekly_summary_revisions(spark, sf_small).collect()
    assert sorted(found, key=str) == sorted(want, key=str) and len({r.change for r in found}) > 1
    assert len(gathered) == 1


def test_prices_of_versions_follow_each_version_s_own_winners(spark):
    load = lambda n: dt.datetime(2024, 1, n)
    # Invented rows of one observation, and of another without a city in its newest row.
    rows = [("1" * 14, "5.0", "SP", "A", load(1), True, True), ("1" * 14, "6.0", "SP", "A", load(2), True, False),
            ("1" * 14, "0.0", "SP", "A", load(3), False, False), ("2" * 14, "7.0", "RJ", "B", load(1), True, False),
            ("2" * 14, "8.0", "RJ", None, load(2), False, True)]
    kinds = "tax_id string, sale_price string, state string, city string, ingested_at timestamp_ntz, old boolean, new boolean"
    staged = spark.createDataFrame(rows, kinds).selectExpr(
        "* except (sale_price)", "cast(sale_price as decimal(10,3)) sale_price", "'GNV' product", "date'2024-01-03' observed_on",
        "'a.csv' source_file", "cast(null as decimal(10,3)) purchase_price", "'SE' region_code")
    found = M.price_counts_of_versions(staged, ["old", "new"]).collect()
    assert {(r.state, float(r.sale_price)): (r.old, r.new) for r in found} == {("SP", 6.0): (1, 0), ("SP", 5.0): (0, 1), ("RJ", 7.0): (1, 0)}


def test_outages_end_with_the_next_load_or_run_on(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    # Invented load times; the wait of exactly 45 days is no outage.
    loads = spark.createDataFrame([(day(n),) for n in (0, 0, 45, 91, 300)] + [(None,)], "ingested_at timestamp_ntz")
    found = [tuple(r) for r in R.source_outages(loads, day(350)).orderBy("last_load").collect()]
    assert found == [
        (day(45), day(90), None, day(91), "warn"),
        (day(91), day(136), day(211), day(300), "error"),
        (day(300), day(345), None, None, "warn"),
    ]
    assert R.source_outages(loads, day(299)).where("ended_at IS NULL").isEmpty()
