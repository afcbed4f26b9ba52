"""Snapshots: a set of changed tables committed together.

Parquet files cannot be updated in place, so a job that changes tables
writes every changed table into a new snapshot folder and marks the folder
committed only after all writes succeeded. Readers take the committed
folder; an interrupted job leaves an uncommitted folder that nothing reads.

Within a snapshot a table is either *replaced* (the whole new version is
written) or *appended* (only the new rows are written, next to the base
table they extend), so appending to a large log never rewrites it.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlour.session import work_root
from parlour.sources.schemas import ALL_TABLES
from parlour.sources.tables import Tables, declared_schema, read_table

COMMIT_MARKER = "_committed"


class Snapshot:
    """Collects table writes of one job run under ``<root>/snapshots/<id>``."""

    def __init__(self, spark: SparkSession, base_location: str, root: str | None = None):
        self.spark = spark
        self.base_location = base_location
        self.root = root or os.path.join(work_root(spark), "snapshots")
        self.snapshot_id = uuid.uuid4().hex[:16]
        self.path = os.path.join(self.root, self.snapshot_id)
        self.replaced: list[str] = []
        self.appended: list[str] = []
        self.outputs: list[str] = []

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        try:
            schema = declared_schema(name)
        except KeyError:
            return df
        return df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])

    def replace(self, name: str, df: DataFrame) -> str:
        """Write the whole new version of table ``name``."""
        target = os.path.join(self.path, "replace", f"{name}.parquet")
        self._conform(name, df).write.mode("error").parquet(target)
        self.replaced.append(name)
        return target

    def append(self, name: str, df: DataFrame) -> str:
        """Write rows to be added to table ``name``."""
        target = os.path.join(self.path, "append", f"{name}.parquet")
        self._conform(name, df).write.mode("error").parquet(target)
        self.appended.append(name)
        return target

    def output_path(self, name: str) -> str:
        return os.path.join(self.path, "output", f"{name}.parquet")

    def output(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job result (report, quarantine) and return it read back."""
        target = self.output_path(name)
        df.write.mode("error").parquet(target)
        self.outputs.append(name)
        return self.spark.read.parquet(target)

    def commit(self) -> str:
        """Mark the snapshot complete; returns its folder."""
        manifest = [(self.snapshot_id, self.base_location, ",".join(self.replaced),
                     ",".join(self.appended), ",".join(self.outputs))]
        self.spark.createDataFrame(
            manifest, "snapshot string, base string, replaced string, appended string, "
                      "outputs string").coalesce(1).write.mode("error").json(
            os.path.join(self.path, COMMIT_MARKER))
        return self.path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The committed snapshot under ``root`` that no other one builds on."""
    try:
        marks = spark.read.json(os.path.join(root, "*", COMMIT_MARKER)).select("snapshot", "base")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    built_on = marks.select(F.element_at(F.split("base", "/"), -1).alias("snapshot")).distinct()
    newest = [r["snapshot"] for r in marks.join(built_on, "snapshot", "left_anti").take(2)]
    if len(newest) > 1:
        raise ValueError(f"snapshots under {root} have no single latest one")
    return os.path.join(root, newest[0])


def committed_tables(spark: SparkSession, snapshot_path: str) -> Tables:
    """The tables as of a committed snapshot, for the next job to read.

    A snapshot builds on stored tables or on an earlier snapshot. A table is
    its last replacement, or else the stored one, with all rows appended since.
    """
    parts: dict[str, list[DataFrame]] = {}
    replaced: set[str] = set()
    location = snapshot_path
    while location.startswith(os.path.dirname(snapshot_path) + "/"):
        mark = spark.read.json(os.path.join(location, COMMIT_MARKER)).first().asDict()
        for kind in ("replace", "append"):
            names = (mark.get("replaced" if kind == "replace" else "appended") or "").split(",")
            for name in filter(None, names):
                if name not in replaced:
                    parts.setdefault(name, []).append(
                        spark.read.schema(declared_schema(name)).parquet(
                            os.path.join(location, kind, f"{name}.parquet")))
        replaced.update(filter(None, (mark.get("replaced") or "").split(",")))
        location = mark["base"]
    for name in parts.keys() - replaced:
        if name in ALL_TABLES:
            parts[name].append(read_table(spark, location, name))
    return Tables(spark, location, {name: reduce(DataFrame.unionByName, frames)
                                    for name, frames in parts.items()})
