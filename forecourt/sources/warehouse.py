"""Publishing tables: write a new version, then switch readers to it.

Plain Parquet has no transactions and Spark refuses to overwrite a table it
is reading, so every build writes into a fresh version folder.  Only after
all of a build's tables are written is one row appended to the namespace's
commit log; readers resolve the newest committed version.  A build that
fails half-way therefore changes nothing that readers see, and a rerun or a
restart simply writes another version.

Layout::

    <root>/<namespace>/v-<version>/<table>/      Parquet files
    <root>/<namespace>/_commits/                 Parquet commit log

A commit maps each table name to a location, so a version may carry a table
over from the previous version without copying it.

The session catalog mirrors the newest version as ``<namespace>.<table>``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.integrity import TableSpec

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
])


def new_version() -> str:
    """A version label that sorts by creation time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None if it doesn't exist.

    Any other failure is raised: taking it for "nothing there yet" would
    silently start a history anew.
    """
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Warehouse:
    """Versioned Parquet tables grouped in namespaces under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def namespace_path(self, namespace: str) -> str:
        return f"{self.root}/{namespace}"

    def version_path(self, namespace: str, version: str) -> str:
        return f"{self.namespace_path(namespace)}/v-{version}"

    def table_location(self, namespace: str, version: str, table: str) -> str:
        return f"{self.version_path(namespace, version)}/{table}"

    def ensure_namespace(self, namespace: str) -> None:
        """Create the catalog namespace unless it exists."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
                       f"LOCATION '{self.namespace_path(namespace)}'")

    def write_table(self, df: DataFrame, namespace: str, version: str, table: str,
                    spec: TableSpec | None = None, partition_by: list[str] | None = None) -> str:
        """Write one table of an uncommitted version; returns its location.

        Every version is a full copy, so files are compressed harder than Spark does by default.
        """
        path = self.table_location(namespace, version, table)
        out = spec.conform(df) if spec is not None else df
        writer = out.write.mode("errorifexists").format("parquet").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def commit(self, namespace: str, version: str, tables: list[str],
               specs: dict | None = None, carried: dict | None = None) -> None:
        """Make ``version`` the one readers see, then point the catalog at it.

        ``tables`` were written in this version; ``carried`` maps further
        table names to locations reused from an earlier version.
        """
        locations = {t: self.table_location(namespace, version, t) for t in tables}
        locations.update(carried or {})
        record = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc), locations)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.namespace_path(namespace)}/_commits")
        self.ensure_namespace(namespace)
        for table, location in locations.items():
            self._register(namespace, table, location, (specs or {}).get(table))

    def _register(self, namespace: str, table: str, location: str, spec: TableSpec | None) -> None:
        name = f"`{namespace}`.`{table}`"
        if self.spark.catalog.tableExists(f"{namespace}.{table}"):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        elif spec is not None:
            self.spark.sql(f"CREATE TABLE {name} ({spec.ddl()}) USING parquet LOCATION '{location}'")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def publish(self, namespace: str, tables: list[tuple[str, DataFrame, TableSpec | None]],
                version: str | None = None, carry_over: list[str] | None = None,
                stored: dict[str, str] | None = None) -> str:
        """Write ``tables`` in the given order into a new version and commit it.

        Tables named in ``carry_over`` keep their location from the newest
        committed version.  ``stored`` maps further tables to where
        :meth:`write_table` has put them already.
        """
        version = version or new_version()
        for table, df, spec in tables:
            self.write_table(df, namespace, version, table, spec)
        carried = dict(stored or {})
        if carry_over:
            current = self.locations(namespace)
            carried |= {t: current[t] for t in carry_over}
        self.commit(namespace, version, [t for t, _, _ in tables],
                    {t: s for t, _, s in tables if s is not None}, carried)
        return version

    def _commit_log(self, namespace: str) -> DataFrame | None:
        return read_if_present(self.spark.read.schema(COMMIT_SCHEMA), f"{self.namespace_path(namespace)}/_commits")

    def current_version(self, namespace: str) -> str | None:
        """The newest committed version, or None before the first commit."""
        log = self._commit_log(namespace)
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def locations(self, namespace: str, version: str | None = None) -> dict:
        """Table name -> location of a committed version (default: newest)."""
        log = self._commit_log(namespace)
        if log is None:
            raise FileNotFoundError(f"nothing committed in namespace {namespace}")
        version = version or self.current_version(namespace)
        row = log.where(F.col("version") == version).select("tables").first()
        if row is None:
            raise FileNotFoundError(f"version {version} of {namespace} is not committed")
        return dict(row["tables"])

    def all_locations(self, namespace: str) -> set[str]:
        """Locations of all committed versions' tables."""
        log = self._commit_log(namespace)
        return set() if log is None else {location for row in log.collect() for location in row["tables"].values()}

    def read(self, namespace: str, table: str, version: str | None = None) -> DataFrame:
        """A table of the given (default: newest committed) version."""
        return self.spark.read.parquet(self.locations(namespace, version)[table])
