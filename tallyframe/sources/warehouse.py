"""The warehouse: layers ``raw``, ``stage`` and ``datamarts`` as Spark databases
whose tables live at explicit locations under one root folder.

Parquet tables have no row-level writes, so new contents are validated, written
to a fresh version directory, and the catalog table is pointed at that directory.
The raw tables are stored in parts, one per year or month: a :class:`Change` writes only
the parts that it names, and the table then consists of these and of the older
directories of all other parts. Readers of the old version are
unaffected and a failed write leaves the table as it was. Every switch is
recorded in a small location log under the root; a new session that knows only
the root re-registers the newest version of every table and view from it, so
creating the warehouse again creates nothing twice.
"""

from __future__ import annotations

import json
import re
import tempfile
import time
import uuid
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe import schemas

LAYERS = ("raw", "stage", "datamarts")

TABLE_SCHEMAS = {
    ("raw", "expense"): schemas.RAW,
    ("raw", "income"): schemas.RAW,
    ("stage", "dim_payee"): schemas.dimension_schema("payee"),
    ("stage", "dim_category"): schemas.dimension_schema("category"),
    ("stage", "dim_envelope"): schemas.dimension_schema("envelope"),
    ("stage", "fact_expense"): schemas.FACT,
    ("stage", "fact_income"): schemas.FACT,
}

#: Tables stored in parts by transaction date.
PARTS = {("raw", "expense"), ("raw", "income")}
#: Lengths of a part, as date patterns. Months suit ledgers of many millions of rows; below that, files would be tiny.
YEARS, MONTHS = "yyyy", "yyyy-MM"


def period(grain: str) -> Column:
    """The part of a raw table that a row is stored in."""
    return F.date_format("txn_date", grain)


@dataclass(frozen=True)
class Change:
    """New contents for some parts of a table; all other parts stay where they are.

    ``rows`` holds every row of ``parts``; a listed part without rows is removed. ``part`` names
    the part of a row where the table has no rule of its own.
    """

    rows: DataFrame
    parts: tuple[str, ...] = ()
    part: Column | None = None


LOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("object", T.StringType(), False),
        T.StructField("location", T.StringType(), True),
        T.StructField("definition", T.StringType(), True),
        T.StructField("version", T.StringType(), False),
    ]
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Taken from the context or from ``spark.checkpoint.dir``. Only a local
    session without either gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def _version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Layered catalog tables under ``root``.

    Each warehouse has databases of its own, named after the layer and
    ``namespace``, so several can be open in one session. The default namespace
    follows from the root; a new session that knows the root finds the same names.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None, grain: str = YEARS):
        self.spark = spark
        self.default_grain = grain  # for raw tables written as a whole; changes keep to that of their table
        self.root = root.rstrip("/")
        self.namespace = f"{zlib.crc32(self.root.encode()):08x}" if namespace is None else namespace
        self.log_path = f"{self.root}/_locations"
        self._made: dict[str, list[str]] = {}  # folders written by this object, with their parts

    def full_name(self, layer: str, name: str) -> str:
        """Catalog name of a table or view."""
        return f"{'_'.join(filter(None, (layer, self.namespace)))}.{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        """A table or view by its catalog name."""
        return self.spark.table(self.full_name(layer, name))

    # -- catalog ---------------------------------------------------------------

    def create(self) -> "Warehouse":
        """Create the layers and the seven tables if missing, and re-register
        every table and view recorded under the root. Idempotent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.full_name(layer, '').rstrip('.')}")
        current = {(r["layer"], r["name"]): r for r in self._current_entries()}
        missing = [k for k in TABLE_SCHEMAS if k not in current]
        if missing:
            entries = [self._write_version(layer, name, self._empty(layer, name)) for layer, name in missing]
            self._record(entries)
            for e in entries:
                current[(e["layer"], e["name"])] = e
        for entry in sorted(current.values(), key=lambda e: e["object"] != "table"):
            self._register(entry)
        return self

    def _empty(self, layer: str, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLE_SCHEMAS[(layer, name)])

    def _log(self) -> DataFrame:
        """Every recorded switch; none for a new warehouse."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:  # a missing log folder means a new warehouse
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def _current_entries(self, layer: str | None = None, name: str | None = None) -> list[dict]:
        """The newest entry of each table and view, or of one."""
        log = self._log().filter(F.col("object").isin("table", "view"))
        if name is not None:
            log = log.filter((F.col("layer") == layer) & (F.col("name") == name))
        latest = log.groupBy("layer", "name").agg(F.max_by(F.struct(*log.columns), "version").alias("e"))
        return [r["e"].asDict() for r in latest.collect()]

    def _record(self, entries: list[dict]) -> None:
        """Append location entries in one write, so they switch together."""
        rows = [(e["layer"], e["name"], e["object"], e.get("location"), e.get("definition"), e["version"])
                for e in entries]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _register(self, entry: dict) -> None:
        full = self.full_name(entry["layer"], entry["name"])
        if entry["object"] == "view":
            sql = re.sub(rf"\b({'|'.join(LAYERS)})\.(\w+)", lambda m: self.full_name(m[1], m[2]), entry["definition"])
            self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {sql}")
            return
        location = entry["location"]
        if self.spark.catalog.tableExists(full):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {full}")
        else:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS.get(
                (entry["layer"], entry["name"]), self.spark.read.parquet(location).schema))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({ddl}) USING parquet LOCATION '{location}'")

    def _write_version(self, layer: str, name: str, new: DataFrame | Change) -> dict:
        version = _version()
        folder = f"{self.root}/{layer}/{name}/v{version}"
        schema = TABLE_SCHEMAS.get((layer, name))
        df = new.rows if isinstance(new, Change) else new
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema]) if schema else df
        self._made[folder] = []
        entry = {"layer": layer, "name": name, "object": "table", "location": folder, "definition": None, "version": version,
                 "written": folder}
        if isinstance(new, Change) or (layer, name) in PARTS:
            parts = self._write_parts(layer, name, out, folder, new if isinstance(new, Change) else None)
            places = ",".join(sorted(parts["parts"].values()))
            entry |= {"location": f"{self.root}/{layer}/{name}/{{{places}}}", "definition": json.dumps(parts)}
        else:
            out.write.mode("errorifexists").parquet(folder)
        return entry

    def _write_parts(self, layer: str, name: str, out: DataFrame, folder: str, change: Change | None) -> dict:
        """Write the rows by part; returns the folder of every part of the table, below the table's own."""
        old, grain = {}, self.default_grain
        if change is not None:
            old, grain = self._stored_parts(self._current_entries(layer, name))
        part = change.part if change is not None and change.part is not None else period(grain)
        # Rebalancing splits a large part over several tasks and keeps small ones together.
        out.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        version = folder.rsplit("/", 1)[1]
        found = self.spark.read.schema("part string").parquet(folder).distinct().collect()
        parts = {r["part"]: f"{version}/part={r['part']}" for r in found}
        self._made[folder] = [f"{folder.rsplit('/', 1)[0]}/{place}" for place in parts.values()]
        if change is not None:
            parts = {p: place for p, place in old.items() if p and p not in change.parts} | parts
        if not parts:  # a table needs a file to carry its columns
            out.limit(0).write.parquet(f"{folder}/empty")
            parts = {"": f"{version}/empty"}
        return {"grain": grain, "parts": parts}

    def _stored_parts(self, entries: list[dict]) -> tuple[dict[str, str], str]:
        """Folder of each part of a table, and the grain of its dates."""
        if not entries or not entries[0]["definition"]:
            return {}, self.default_grain
        stored = json.loads(entries[0]["definition"])
        return stored["parts"], stored["grain"]

    def grain(self, layer: str, name: str) -> str:
        """How long the parts of a stored raw table are."""
        return self._stored_parts(self._current_entries(layer, name))[1]

    # -- writes ----------------------------------------------------------------

    def publish(
        self,
        tables: dict[tuple[str, str], DataFrame | Change],
        markers: tuple[str, ...] = (),
        check: Callable[[dict[tuple[str, str], DataFrame]], None] | None = None,
    ) -> dict[tuple[str, str], str]:
        """Replace the contents of several tables, or of some of their parts, together.

        All new versions are written first; one log append then switches them
        at once, so either every table changes or none does. ``check``, when
        given, receives the written versions as read back from storage before
        the switch and raises to reject them: every table then keeps its
        current contents and the written versions stay unreferenced. Checking
        the written files rather than the plan computes each table once.
        ``markers`` are recorded in the same append; a stream uses them to know
        which of its micro-batches are already applied.
        """
        items = list(tables.items())
        # Independent writes run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(items)))) as pool:
            entries = list(pool.map(lambda item: self._write_version(item[0][0], item[0][1], item[1]), items))
        if check is not None:
            check({(e["layer"], e["name"]): self._written(e) for e in entries})
        version = _version()
        entries += [{"layer": "_markers", "name": m, "object": "marker", "location": None, "definition": None,
                     "version": version} for m in markers]
        self._record(entries)
        entries = [e for e in entries if e["object"] == "table"]
        for e in entries:
            self._register(e)
        return {(e["layer"], e["name"]): e["location"] for e in entries}

    def _written(self, entry: dict) -> DataFrame:
        schema = TABLE_SCHEMAS.get((entry["layer"], entry["name"])) or self.spark.read.parquet(entry["location"]).schema
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(entry["written"])

    def full_refresh(self, layer: str, name: str, df: DataFrame) -> str:
        """Truncate-and-insert: the table afterwards holds exactly ``df``."""
        return self.publish({(layer, name): df})[(layer, name)]

    def keep_version(self, layer: str, name: str, kept: str) -> None:
        """Give the present contents of a table a name of their own. They share their files, and later changes leave them alone."""
        entry = self._current_entries(layer, name)[0] | {"name": kept, "version": _version()}
        self._record([entry])
        self._register(entry)

    def remove_unused(self) -> int:
        """Delete what this object wrote and no table consists of any more; returns the number of folders deleted.

        Versions written by others, or under a name given by :meth:`keep_version`, stay. DataFrames that still read an
        older version fail afterwards.
        """
        used = set()
        for entry in self._current_entries():
            if entry["object"] == "table":
                places, _ = self._stored_parts([entry])
                used |= {f"{entry['location'].split('/{')[0]}/{place}" for place in places.values()} or {entry["location"]}
        files = self.spark._jvm.org.apache.hadoop.fs
        removed = 0
        for folder, parts in list(self._made.items()):
            if folder in used or any(part in used for part in parts):
                unused = [part for part in parts if part not in used] if folder not in used else []
            else:
                unused = [folder]
                del self._made[folder]
            for place in unused:
                path = files.Path(place)
                removed += bool(path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True))
        return removed

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Create or replace a live view; it reads the current tables on every query.

        ``sql`` names this warehouse's tables by layer, such as ``stage.fact_expense``.
        """
        entry = {"layer": layer, "name": name, "object": "view", "location": None, "definition": sql,
                 "version": _version()}
        self._record([entry])
        self._register(entry)

    def has_marker(self, name: str) -> bool:
        return not self._log().filter((F.col("layer") == "_markers") & (F.col("name") == name)).isEmpty()

    # -- reads -----------------------------------------------------------------

    def has_table(self, layer: str, name: str) -> bool:
        return bool(self._current_entries(layer, name))

    def location(self, layer: str, name: str) -> str:
        """Folder of a table's newest version, by this warehouse's own log."""
        found = self._current_entries(layer, name)
        if not found:
            raise ValueError(f"{self.root} has no table {layer}.{name}")
        return found[0]["location"]

    def table(self, layer: str, name: str) -> DataFrame:
        """The current contents, read from the table's present location."""
        return self.spark.read.parquet(self.location(layer, name))
