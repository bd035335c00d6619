"""Landed Parquet tables, read with declared schemas.

A root folder holds one ``<name>.parquet`` per table.  Declared schemas keep
types stable when a file is written by another tool, and let Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cranklog.schemas import TABLES
from cranklog.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class FleetTables:
    """Lazily opened landed tables of one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def fetch_runs(self) -> DataFrame:
        return self._get("fetch_runs")

    @property
    def bike_records(self) -> DataFrame:
        return self._get("bike_records")

    @property
    def component_records(self) -> DataFrame:
        return self._get("component_records")

    @property
    def detail_files(self) -> DataFrame:
        return self._get("detail_files")

    @property
    def component_payloads(self) -> DataFrame:
        return self._get("component_payloads")

    @property
    def installation_payloads(self) -> DataFrame:
        return self._get("installation_payloads")


def open_tables(spark: SparkSession, root: str) -> FleetTables:
    """Open the landed tables under ``root`` in a UTC session."""
    prepare(spark)
    return FleetTables(spark, root)
