"""Streams end equal to the batch jobs, also when restarted midway."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalise
from pricemart import tables as TB
from pricemart.plans import jobs
from pricemart.plans import models as M
from pricemart.sources.versions import VersionedTables
from pricemart.streaming import observations as S


def test_stream_restart_matches_batch(spark, sf_small, monkeypatch):
    root = tempfile.mkdtemp(prefix="pricemart-stream-test-")
    bronze = TB.read_bronze_table(spark, sf_small)
    files = sorted(r.source_file for r in bronze.select("source_file").distinct().collect())
    # Later files first, so corrections arrive before the rows they replace.
    first, second = files[len(files) // 2:], files[: len(files) // 2]
    source = f"{root}/landing"
    bronze.where(F.col("source_file").isin(first)).write.parquet(f"{source}/part=1")
    stores = S.ObservationStores(spark, f"{root}/stores", TB.read_states(spark, sf_small))
    S.run_observation_stream(spark, f"{source}/*", stores, f"{root}/checkpoint")
    bronze.where(F.col("source_file").isin(second)).write.parquet(f"{source}/part=2")
    # The first attempt at the second batch stops after all rows are written, before they count.
    before = normalise(map(tuple, stores.weekly_summary().collect()))
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTables, "_log", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            S.run_observation_stream(spark, f"{source}/*", stores, f"{root}/checkpoint")
    assert normalise(map(tuple, stores.weekly_summary().collect())) == before
    S.run_observation_stream(spark, f"{source}/*", stores, f"{root}/checkpoint")
    # A third run with nothing new changes nothing.
    version = stores.tables.version()
    S.run_observation_stream(spark, f"{source}/*", stores, f"{root}/checkpoint")
    assert stores.tables.version() == version

    valid = jobs.validate_observations(spark, sf_small)
    assert normalise(map(tuple, stores.validated().collect())) == normalise(map(tuple, valid.collect()))
    summary = jobs.build_weekly_summary(spark, sf_small)
    assert normalise(map(tuple, stores.weekly_summary().collect())) == normalise(map(tuple, summary.collect()))
    stations = M.dim_station(valid)
    assert normalise(map(tuple, stores.stations().select(*stations.columns).collect())) == normalise(
        map(tuple, stations.collect()))


def test_station_falls_back_when_its_latest_row_is_corrected_away(spark):
    import datetime as dt

    from pricemart.tables import BRONZE_SCHEMA

    def row(date, price, file, loaded, name):
        return ("SE", "SP", "CITY", name, "11111111000111", "Rua", "1", None, "B", "01000-000", "GNV", date, price,
                None, "R$/m³", "ALFA", file, loaded)

    # Invented visits of one station for the test.
    t1, t2, t3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    root = tempfile.mkdtemp(prefix="pricemart-stream-fallback-")
    states = spark.createDataFrame([("SP", "São Paulo", "Sudeste")], "state string, state_name string, region string")
    stores = S.ObservationStores(spark, f"{root}/stores", states)
    batches = [
        [row("02/01/2024", "5,0", "a.csv", t1, "OLD NAME"), row("20/01/2024", "5,1", "a.csv", t1, "NEW NAME")],
        # A newer file withdraws the 20 January price: that observation becomes invalid.
        [row("20/01/2024", "0", "b.csv", t2, "NEW NAME")],
        # An older visit arriving late changes nothing about the latest row.
        [row("01/01/2024", "4,9", "c.csv", t3, "OLDEST NAME")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(f"{root}/in/part={i}")
        S.run_observation_stream(spark, f"{root}/in/*", stores, f"{root}/ckpt")
    got = stores.stations().collect()
    assert [(r.station_name, r.last_observed_on) for r in got] == [("OLD NAME", dt.date(2024, 1, 2))]
    everything = spark.read.parquet(f"{root}/in/*").select(*BRONZE_SCHEMA.fieldNames())
    want = M.dim_station(M.validate_observations(M.stage_observations(everything))).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_first_winners_are_written_once(spark, sf_small, monkeypatch):
    root = tempfile.mkdtemp(prefix="pricemart-stream-once-")
    stores = S.ObservationStores(spark, f"{root}/stores", TB.read_states(spark, sf_small))
    monkeypatch.setattr(S, "stored", lambda *_: 1 / 0)  # no copy beside the table
    stores.merge_batch(TB.read_bronze_table(spark, sf_small), 0)
    assert stores.validated().count() == jobs.validate_observations(spark, sf_small).count()
