"""Merging one ingest's changes equals rebuilding over the bronze it leaves."""

import datetime as dt

from compare import normalise
from pricemart.plans import analytics as A
from pricemart.plans import jobs
from pricemart.plans import models as M


def _rebuilt(spark, tables):
    bronze_after = jobs.ingest_landed_files(spark, tables)
    return M.validate_observations(M.stage_observations(bronze_after))


def test_fact_merge_equals_rebuild(spark, sf_small):
    want = M.fact_price(_rebuilt(spark, sf_small))
    got = jobs.incremental_fact_merge(spark, sf_small)
    assert normalise(map(tuple, got.select(*want.columns).collect())) == normalise(map(tuple, want.collect()))
    assert got.count() == got.select("observation_id").distinct().count()


def test_history_merge_equals_rebuild(spark, sf_small):
    want = A.station_brand_history(_rebuilt(spark, sf_small))
    got = jobs.merge_station_brand_history(spark, sf_small)
    assert normalise(map(tuple, got.select(*want.columns).collect())) == normalise(map(tuple, want.collect()))
