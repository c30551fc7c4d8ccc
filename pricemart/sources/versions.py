"""Tables in one folder that change together, or not at all.

New rows go to new folders. A version is one small file that lists the folders
each table consists of; once it is written, readers see all changes of the
version, and before that none. A run that stops halfway leaves the last version
as it was, and reads that are under way keep their files.

A table may be kept in slices by one column, such as a week or a source file. A
change then replaces the slices it names and leaves the others where they are.
Folders of older versions stay until the operator removes them. One writer at a
time is assumed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import namedtuple
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One entry for each table, or for each slice of it. `place` is a folder of this
#: store, a full path for rows that were taken over, or null for an emptied slice.
Entry = namedtuple("Entry", ["name", "by", "slice", "place", "schema"])
LOG_SCHEMA = "name string, by string, slice string, place string, schema string"


@dataclass
class Change:
    """New rows of a table: all of them, or, with `by`, those of the slices that
    occur in them or in `emptied`."""

    name: str
    rows: DataFrame
    by: str | None = None
    emptied: Iterable = field(default_factory=tuple)


@dataclass
class Written:
    """A change whose rows lie in the store, but don't count until it is committed."""

    change: Change
    entries: list[Entry]
    rows: DataFrame


def slice_text(value) -> str:
    return "null" if value is None else str(value)


def _slice(by: str) -> Column:
    return F.coalesce(F.col(by).cast("string"), F.lit("null"))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _current(self) -> tuple[int, list[Entry]]:
        """The number and entries of the last complete version, 0 if there is none."""
        log = f"{self.root}/_log"
        if not _exists(self.spark, log):
            return 0, []
        files = self.spark.read.schema(LOG_SCHEMA).parquet(log).inputFiles()
        version = max((int(re.search(r"version=(\d+)/[^/]*$", f)[1]) for f in files), default=0)
        if not version:
            return 0, []
        return version, [Entry(*r) for r in self.spark.read.schema(LOG_SCHEMA).parquet(f"{log}/version={version}").collect()]

    def version(self) -> int:
        return self._current()[0]

    def read(self, name: str, slices: Iterable | None = None) -> DataFrame | None:
        """The table as of the last version, or None if no version has it. With
        `slices`, the folders of other slices aren't read; rows that were taken
        over have no such folders and all come, unless every wanted slice was
        replaced since."""
        entries = [e for e in self._current()[1] if e.name == name]
        if not entries:
            return None
        schema = T.StructType.fromJson(json.loads(entries[0].schema))
        sliced = [e for e in entries if e.slice is not None]
        wanted = None if slices is None else {slice_text(v) for v in slices}
        replaced = wanted is not None and wanted <= {e.slice for e in sliced}
        frames = []
        for entry in entries:
            if entry.slice is None and entry.place and not replaced:
                path = entry.place if ":/" in entry.place or entry.place.startswith("/") else f"{self.root}/_tables/{name}/{entry.place}"
                rows = self.spark.read.schema(schema).parquet(path)
                frames.append(rows.where(~_slice(entry.by).isin([e.slice for e in sliced])) if sliced else rows)
        live = [e for e in sliced if e.place and (wanted is None or e.slice in wanted)]
        if live:
            base = f"{self.root}/_tables/{name}"
            with_slice = T.StructType([*schema.fields, T.StructField("__place", T.StringType()), T.StructField("__slice", T.StringType())])
            rows = self.spark.read.schema(with_slice).option("basePath", base).parquet(*sorted({f"{base}/{e.place}" for e in live}))
            own = F.concat_ws("/", "__place", "__slice").isin([f"{e.place.removeprefix('__place=')}/{e.slice}" for e in live])
            frames.append(rows.where(own).select(*schema.fieldNames()))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)

    def write(self, change: Change) -> Written:
        """Write a change's rows to a folder of their own. What else a version needs
        can be worked out from there before they are committed."""
        place = f"__place={uuid.uuid4().hex}"
        path = f"{self.root}/_tables/{change.name}/{place}"
        schema = change.rows.schema.json()
        rows = lambda: self.spark.read.schema(change.rows.schema).parquet(path).select(*change.rows.columns)
        if not change.by:
            change.rows.write.option("compression", "zstd").parquet(path)
            return Written(change, [Entry(change.name, None, None, place, schema)], rows())
        change.rows.withColumn("__slice", _slice(change.by)).write.option("compression", "zstd").partitionBy("__slice").parquet(path)
        # Only folder names are read.
        found = {r["__slice"] for r in self.spark.read.schema("__slice string").parquet(path).distinct().collect()}
        gone = {slice_text(v) for v in change.emptied} - found
        entries = [Entry(change.name, change.by, s, place if s in found else None, schema) for s in sorted(found | gone)]
        return Written(change, entries, rows())

    def commit(self, *changes: Change | Written) -> int:
        """Write all changes that aren't yet, then switch to them at once. Returns the version's number."""
        written = [change if isinstance(change, Written) else self.write(change) for change in changes]
        version, entries = self._current()
        for change, fresh in ((w.change, w.entries) for w in written):
            replaced = {e.slice for e in fresh}
            kept = [e for e in entries if e.name != change.name or change.by and e.slice not in replaced]
            # A sliced table without any rows still has its columns.
            known = fresh or [e for e in kept if e.name == change.name]
            entries = kept + fresh + ([] if known else [Entry(change.name, change.by, None, None, change.rows.schema.json())])
        return self._log(version + 1, entries)

    def take_over(self, name: str, path: str, by: str, schema: T.StructType) -> int:
        """Start a sliced table from the Parquet files at `path`, which stay where they are."""
        version, entries = self._current()
        entry = Entry(name, by, None, path, schema.json())
        return self._log(version + 1, [e for e in entries if e.name != name] + [entry])

    def _log(self, version: int, entries: list[Entry]) -> int:
        # One file, which appears as a whole.
        log = self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1)
        log.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(f"{self.root}/_log")
        return version
