"""The warehouse's table store: Parquet folders under one root, registered in
the session catalog, replaced safely and audited.

Each write of a table goes to a new folder ``<root>/<layer>/<table>/<version>``.
Only when the write has finished is an audit row appended and the catalog entry
switched to it, so a failed or interrupted write leaves the previous version as
the readable table. The audit table is also the table of record:
the current version of a table is the folder of its latest successful write,
which lets a new session reopen the warehouse.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("seconds", T.DoubleType(), True),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("location", T.StringType(), True),
    ]
)


@dataclass
class WriteResult:
    table: str
    status: str
    rows: int | None
    seconds: float
    error: str | None
    location: str | None


class Warehouse:
    """Tables of one warehouse rooted at ``root``.

    ``prefix`` is put before the layer names to form catalog namespaces, so
    several warehouses can share one session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.run_id = run_id or dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self._audit_ready = self._followed = False

    # names and places -------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} "
            f"LOCATION '{self.root}/_catalog/{self.namespace(layer)}.db'"
        )

    # reading ------------------------------------------------------------
    def audit(self) -> DataFrame:
        """Every table load recorded so far, across runs.

        Each audit row is its own small folder under ``_audit``, so loads that
        run at the same time never write into the same folder. An empty entry
        is written first, so the folder exists even before the first load.
        """
        if not self._audit_ready:
            self.spark.createDataFrame([], AUDIT_SCHEMA).write.mode("overwrite").parquet(f"{self.audit_path}/empty")
            self._audit_ready = True
        return self.spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.audit_path)

    def current_location(self, layer: str, table: str) -> str | None:
        ok = self.audit().filter(
            (F.col("layer") == layer) & (F.col("table_name") == table) & (F.col("status") == "ok")
        )
        latest = ok.orderBy(F.col("started_at").desc(), F.col("location").desc()).select("location").limit(1)
        rows = latest.collect()
        return rows[0]["location"] if rows else None

    def table(self, layer: str, table: str) -> DataFrame:
        """The current version of a table; registers it in the catalog when a
        new session opens an existing warehouse."""
        if not self._followed:
            self._follow_record()
        name = self.name(layer, table)
        if not self.spark.catalog.tableExists(name):
            location = self.current_location(layer, table)
            if location is None:
                raise LookupError(f"table {name} has never been written")
            self._register(layer, table, location)
        return self.spark.table(name)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table)) or (
            self.current_location(layer, table) is not None
        )

    # writing ------------------------------------------------------------
    def _register(self, layer: str, table: str, location: str) -> None:
        """Point the catalog entry to a folder. An entry of the same columns is
        switched in place, so readers always find the table."""
        self.ensure_layer(layer)
        name = self.name(layer, table)
        if self._location(layer, table) and self.spark.table(name).schema == self.spark.read.parquet(location).schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
            return
        self.drop(layer, table)
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def _location(self, layer: str, table: str) -> str | None:
        """Folder of a table's catalog entry; None if there is none or it is a view."""
        name = self.name(layer, table)
        if not self.spark.catalog.tableExists(name):
            return None
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        return about.get("Location") if about.get("Type") != "VIEW" else None

    def _follow_record(self) -> None:
        """Point catalog entries that a stopped run left behind to the tables of record."""
        self._followed = True
        ok = self.audit().where("status = 'ok'").groupBy("layer", "table_name").agg(F.max_by("location", F.struct("started_at", "location")).alias("location"))
        # One row for each table of the warehouse.
        for row in ok.collect():
            entry = self._location(row["layer"], row["table_name"])
            if entry and entry.rsplit("/", 1)[-1] != row["location"].rsplit("/", 1)[-1]:
                self._register(row["layer"], row["table_name"], row["location"])

    def drop(self, layer: str, table: str) -> None:
        """Remove the catalog entry, whether a table or a view; data folders stay."""
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(name):
            kind = [t.tableType for t in self.spark.catalog.listTables(self.namespace(layer)) if t.name == table]
            if kind and kind[0] == "VIEW":
                self.spark.sql(f"DROP VIEW IF EXISTS {name}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, make: Callable[[], DataFrame], layer: str, table: str) -> tuple[WriteResult, dt.datetime, Exception | None]:
        """Build and write a table into a new folder, not yet visible as the table."""
        started = dt.datetime.now()
        t0 = time.monotonic()
        location = f"{self.root}/{layer}/{table}/{started.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        try:
            make().observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(location)
            return WriteResult(table, "ok", int(obs.get["rows"]), time.monotonic() - t0, None, location), started, None
        except Exception as exc:
            message = "".join(traceback.format_exception_only(type(exc), exc)).strip()[:2000]
            return WriteResult(table, "failed", None, time.monotonic() - t0, message, None), started, exc

    def replace(self, df: DataFrame | Callable[[], DataFrame], layer: str, table: str, raise_on_error: bool = True) -> WriteResult:
        """Fully replace ``layer.table`` with ``df``, or with what it builds when
        it is a function, and append one audit row.

        The data is written to a new folder first; the old version stays the
        table until that write has succeeded.
        """
        result, started, error = self._write(df if callable(df) else lambda: df, layer, table)
        self._append_audit(layer, (result, started))
        if error is None:
            self._register(layer, table, result.location)
        if error is not None and raise_on_error:
            raise error
        return result

    def replace_together(self, layer: str, tables: Mapping[str, Callable[[dict[str, WriteResult]], DataFrame]]) -> dict[str, WriteResult]:
        """Replace tables that must agree with each other.

        Each is built in turn by a function that gets the results of those
        before it, and written to a new folder. If one fails, all old ones stay. When
        all are complete, one entry in the audit table makes them the tables of record
        at once. A run that stops before it has changed nothing; after one that stops
        behind it, whoever opens the warehouse next finds all new tables.
        """
        done: dict[str, WriteResult] = {}
        starts: dict[str, dt.datetime] = {}
        for table, make in tables.items():
            done[table], starts[table], error = self._write(lambda make=make: make(done), layer, table)
            if error is not None:
                reason = f"not published: {table} failed"
                failed = {name: replace(r, status="failed", error=r.error or reason, rows=None, location=None) for name, r in done.items()}
                self._append_audit(layer, *((r, starts[name]) for name, r in failed.items()))
                raise error
        self._append_audit(layer, *((r, starts[table]) for table, r in done.items()))
        for table, r in done.items():
            self._register(layer, table, r.location)
        return done

    def record_failure(self, layer: str, table: str, error: str) -> None:
        """Append an audit row for a table that could not be loaded."""
        self._append_audit(layer, (WriteResult(table, "failed", None, 0.0, error[:2000], None), dt.datetime.now()))

    def _append_audit(self, layer: str, *loads: tuple[WriteResult, dt.datetime]) -> None:
        """Record loads in one file, so that either all or none of them count."""
        rows = [(self.run_id, layer, r.table, r.status, r.error, r.rows, float(r.seconds), started, r.location) for r, started in loads]
        entry = f"{self.audit_path}/{loads[0][1].strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.parquet(entry)

    def define_view(self, layer: str, view: str, sql: str) -> None:
        """Create or replace a view, replacing a table of the same name."""
        self.ensure_layer(layer)
        name = self.name(layer, view)
        if self.spark.catalog.tableExists(name):
            kinds = [t.tableType for t in self.spark.catalog.listTables(self.namespace(layer)) if t.name == view]
            if kinds and kinds[0] != "VIEW":
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
