"""The stored tables of one store folder, read lazily and typed.

A store is a folder of Parquet tables, or a *home*: a folder whose ledger says
where each table's parts lie.  A job that changes a home writes its parts to
new folders first and then adds one file to the ledger, which switches all
tables of the change at once.  A job that dies before that leaves every table
as it was.  All jobs read either kind by the same ``root``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courtside import model
from courtside.session import checkpoint_root, run_folder
from courtside.sources import tables

LEDGER = "version long, table string, mode string, path string"
# What a ledger line does to the table as it was: replace it, add lines to it,
# or replace the lines of those competition-seasons that the part holds.
WHOLE, ADD, COHORTS = "whole", "add", "cohorts"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


@dataclass
class Store:
    """Typed, lazy handles on the tables of one folder, as they are when first read."""

    spark: SparkSession
    root: str

    @cached_property
    def ledger(self) -> list:
        """The ledger's lines in order: a few for each job that changed the home."""
        rows = read_if_present(self.spark, f"{self.root.rstrip('/')}/ledger", LEDGER).collect()
        return sorted(rows, key=lambda r: r.version)

    def parts(self, name: str) -> list:
        """The ledger's lines that make up a table."""
        own = [e for e in self.ledger if e.table == name]
        whole = [i for i, e in enumerate(own) if e.mode == WHOLE]
        return own[whole[-1]:] if whole else own

    def table(self, name: str) -> DataFrame:
        df = None
        for entry in self.parts(name):
            schema = model.TABLE_SCHEMAS.get(name)
            part = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(entry.path)
            if df is None:
                df = part
                continue
            if entry.mode == COHORTS:
                df = df.join(part.select(*model.COHORT).distinct(), model.COHORT, "left_anti").select(*part.columns)
            df = df.unionByName(part)
        return tables.read_table(self.spark, self.root, name) if df is None else df

    def change(self, tables_: dict[str, tuple[str, DataFrame]]) -> Store:
        """Store new parts, ``{table: (mode, rows)}``, and switch to them in one step."""
        lines = []
        for name, (mode, df) in tables_.items():
            path = run_folder(self.spark, f"{name}-part", self.root)
            df.write.parquet(path)
            lines.append((name, mode, path))
        return self.record(lines)

    def record(self, lines: list[tuple[str, str, str]]) -> Store:
        """Add ``(table, mode, path)`` lines to the ledger as one file; gives the store after it."""
        version = max((e.version for e in self.ledger), default=0) + 1
        rows = self.spark.createDataFrame([(version, *line) for line in lines], LEDGER)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/ledger")
        return Store(self.spark, self.root)

    @property
    def per36(self) -> DataFrame:
        return self.table("per36_lines")

    @property
    def misc(self) -> DataFrame:
        return self.table("misc_lines")

    @property
    def advanced(self) -> DataFrame:
        return self.table("advanced_lines")

    @property
    def players(self) -> DataFrame:
        return self.table("players")

    @property
    def crawl(self) -> DataFrame:
        return self.table("crawl_pages")

    @property
    def positions(self) -> DataFrame:
        """Position dimension (first sheet row per code)."""
        return tables.load_positions(self.table("position_values"))

    @property
    def teams(self) -> DataFrame:
        """Team dimension (first sheet row per name)."""
        return tables.load_teams(self.table("national_teams"))

    def weights(self) -> dict[str, dict[str, float]]:
        """Validated model weights."""
        return tables.load_coefficients(self.table("rating_weights"))


def open_home(spark: SparkSession, root: str, home: str) -> Store:
    """The home at ``home``; a new one begins with the tables that ``root`` has."""
    store = Store(spark, home)
    if store.ledger:
        return store
    source = Store(spark, root)
    lines = [(e.table, e.mode, e.path) for name in model.TABLE_SCHEMAS for e in source.parts(name)]
    return store.record(lines or [(name, WHOLE, f"{root.rstrip('/')}/{name}.parquet") for name in model.TABLE_SCHEMAS])


def output_folder(spark: SparkSession, root: str, out: str | None) -> str:
    """Where a job over ``root`` writes: ``out`` when given, else a folder
    under the checkpoint root that is stable for this input folder."""
    if out:
        return out.rstrip("/")
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/store-{tag}"
