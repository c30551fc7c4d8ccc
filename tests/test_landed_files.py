"""Landed-file jobs against Python's csv, hashlib and zipfile on the real landed files."""

import csv
import hashlib
import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from pricemart.plans import jobs
from pricemart.sources import landing
from pricemart.sources.landing import KNOWN_HEADERS


def _landed_csvs(tables_dir):
    out = {}
    for r in pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist():
        data, name, members = r["content"], r["file_name"], 1
        if name.lower().endswith(".zip"):
            z = zipfile.ZipFile(io.BytesIO(data))
            csvs = [m for m in z.infolist() if m.filename.lower().endswith(".csv")]
            members = len(csvs)
            data = z.read(csvs[0]) if csvs else None
            name = name[: name.rfind(".")] + ".csv" if csvs else None
        out[r["file_id"]] = (name, data, members)
    return out


def test_fingerprints_and_encodings(spark, sf_medium):
    files = _landed_csvs(sf_medium)
    got = {r.file_id: r for r in jobs.fingerprint_files(spark, sf_medium).collect()}
    enc = {r.file_id: r for r in jobs.detect_file_encoding(spark, sf_medium).collect()}
    for fid, (name, data, members) in files.items():
        assert got[fid].csv_name == name and got[fid].csv_members == members
        assert got[fid].sha256 == (hashlib.sha256(data).hexdigest() if data is not None else None)
        try:
            data.decode("utf-8")
            expected = "UTF-8"
        except UnicodeDecodeError:
            expected = "ISO-8859-1"
        assert enc[fid].encoding == expected
        assert enc[fid].has_bom == data.startswith(b"\xef\xbb\xbf")
        first = data.split(b"\n", 1)[0]
        assert enc[fid].line_ending == ("CRLF" if first.endswith(b"\r") else "LF")


def test_parsed_rows_equal_python_csv(spark, sf_medium):
    names = dict(KNOWN_HEADERS)
    want = Counter()
    for fid, (name, data, _) in _landed_csvs(sf_medium).items():
        if data is None:
            continue
        try:
            text = data.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = data.decode("latin-1")
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"')
        header = next(reader)
        for row in reader:
            if not row:
                continue
            values = {names[h]: (v if v != "" else None) for h, v in zip(header, row) if h in names}
            want[(fid, name) + tuple(values.get(c) for _, c in KNOWN_HEADERS)] += 1
    got = Counter(tuple(r) for r in jobs.parse_landed_csv(spark, sf_medium).collect())
    assert got == want


def test_several_tasks_parse_one_large_file(spark, monkeypatch):
    monkeypatch.setattr(landing, "RUN_LINES", 10)
    text = "Estado - Sigla;Municipio\n" + "".join(f"SP;CITY {i}\n" for i in range(200))
    file = spark.createDataFrame([(1, "a.csv", bytearray(text.encode()))], "file_id bigint, csv_name string, csv binary")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # runs this small would be joined again
    try:
        rows = landing.parse_rows(file).select("city", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(r.city for r in rows) == sorted(f"CITY {i}" for i in range(200))
    assert len({r.task for r in rows}) > 1
