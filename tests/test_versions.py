"""Versioned tables: all changes of a version appear together, or none."""

import tempfile

import pytest

from pricemart.sources.versions import Change, VersionedTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark):
    return VersionedTables(spark, tempfile.mkdtemp(prefix="pricemart-versions-") + "/store")


def test_whole_tables_switch_together(spark, store):
    assert store.read("a") is None and store.version() == 0
    store.commit(Change("a", spark.range(3)), Change("b", spark.range(2)))
    before = store.read("a")
    broken = spark.range(4).selectExpr("id div (id - id) as id")  # fails when it is written
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.commit(Change("a", spark.range(9)), Change("b", broken))
    assert (store.version(), store.read("a").count(), store.read("b").count()) == (1, 3, 2)
    store.commit(Change("a", store.read("a").unionByName(spark.range(3))), Change("b", spark.range(0)))
    assert (store.version(), store.read("a").count(), store.read("b").count()) == (2, 6, 0)
    assert before.count() == 3  # a read that began before the switch keeps its files


def test_slices_are_replaced_one_by_one(spark, store):
    frame = lambda *rows: spark.createDataFrame(rows, "day date, file string, n int")
    one = frame((None, "a b.csv", 1), (None, "a%20/é=.csv", 2), (None, None, 3))
    store.commit(Change("t", one, by="file"))
    store.commit(Change("t", frame((None, "a b.csv", 4)), by="file", emptied=[None, "unknown"]))
    assert _rows(store.read("t")) == [(None, "a b.csv", 4), (None, "a%20/é=.csv", 2)]
    store.commit(Change("t", frame(), by="file", emptied=["a b.csv", "a%20/é=.csv"]))
    assert _rows(store.read("t")) == [] and store.read("t").columns == ["day", "file", "n"]
    store.commit(Change("new", frame(), by="file"))
    assert store.read("new").columns == ["day", "file", "n"]


def test_rows_taken_over_stay_in_place(spark, store):
    path = tempfile.mkdtemp(prefix="pricemart-given-") + "/t.parquet"
    given = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "file string, n int")
    given.write.parquet(path)
    store.take_over("t", path, "file", given.schema)
    store.commit(Change("t", spark.createDataFrame([("a", 9)], given.schema), by="file", emptied=[]))
    assert _rows(store.read("t")) == sorted([("a", 9), ("b", 2), (None, 3)], key=str)
    # Only slices that weren't replaced need the given files.
    assert not any(path in f for f in store.read("t", ["a"]).inputFiles()) and _rows(store.read("t", ["a"])) == [("a", 9)]
    assert ("b", 2) in _rows(store.read("t", ["a", "b"]))
    store.commit(Change("t", spark.createDataFrame([], given.schema), by="file", emptied=["b", None]))
    assert _rows(store.read("t")) == [("a", 9)]
    assert spark.read.parquet(path).count() == 3


def test_written_rows_can_be_read_before_they_count(spark, store):
    written = store.write(Change("t", spark.createDataFrame([("a", 1), (None, 2)], "file string, n int"), by="file"))
    assert _rows(written.rows) == sorted([("a", 1), (None, 2)], key=str) and store.read("t") is None
    store.commit(written, Change("u", spark.range(2)))
    assert (_rows(store.read("t")), store.read("u").count(), store.version()) == (_rows(written.rows), 2, 1)
