"""The layered warehouse on plain Parquet: RAW, SILVER and GOLD under one root.

Each table is a folder ``<root>/<layer>/<table>``. Large tables (RAW captures,
SILVER prices, GOLD facts) are partitioned by the UTC date of the capture, so
incremental loads and fact upserts touch only the dates they change.

A warehouse can start from existing tables (``seed``, a folder of
``<table>.parquet``): append-only tables then read the seed together with
their own appended files, and the seed is never written; tables that are
rewritten (the GOLD station dimension) are copied once into the root.

Writes that depend on the table they replace go through a staging folder: the
new state is written first, then swapped in. This also cuts the lineage of
every step, so a lost executor never recomputes the whole refresh.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surtidor.functions.times import utc_date
from surtidor.operators.conform import conform_table
from surtidor.operators.ingest import first_per_id
from surtidor.schemas import TABLES
from surtidor.sources.tables import table_path

PARTITION = "capture_date"

# Layer and date partitioning of every warehouse table.
LAYOUT = {
    "raw_captures": ("raw", True),
    "ingestion_log": ("raw", False),
    "quarantine": ("raw", False),
    "capture_places": ("raw", False),
    "capture_revisions": ("raw", False),
    "station_registry": ("silver", False),
    "price_history": ("silver", True),
    "price_places": ("silver", True),
    "station_changes": ("silver", True),
    "etl_runs": ("silver", False),
    "loaded_captures": ("silver", False),
    "gold_stations": ("gold", False),
    "gold_products": ("gold", False),
    "gold_datetimes": ("gold", False),
    "gold_facts": ("gold", True),
    "gold_backlog": ("gold", False),
}

# Tables that are rewritten rather than appended to.
REWRITTEN = {"gold_stations", "gold_facts"}

# Tables replaced as a whole. Each version has its own folder, and a row appended to a small
# table of versions makes it current, so a crash while writing leaves the version before it.
VERSIONED = {"gold_stations", "gold_backlog"}
VERSIONS = "seq bigint, folder string"

REJECTS = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def on_dates(table: DataFrame, dates: DataFrame, column: str = PARTITION) -> DataFrame:
    """Rows of a date-partitioned table on the dates of ``dates`` (both name them ``column``).

    The dates, one a day at most, become a literal list, so only their own partitions are
    listed and read, however far apart they lie.
    """
    days = [row[0] for row in dates.select(column).distinct().collect()]
    return table.filter(F.col(column).isin(days))


@dataclass
class Warehouse:
    """Tables of one warehouse root, with readers and idempotent writers."""

    spark: SparkSession
    root: str
    seed: str | None = None
    seeded: tuple[str, ...] = ()
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self._ready: set[str] = set()
        self._staged: list[str] = []

    # -- layout -------------------------------------------------------------
    def path(self, name: str) -> str:
        layer, _ = LAYOUT[name]
        return f"{self.root}/{layer}/{name}"

    def _stored_schema(self, name: str) -> T.StructType:
        schema = TABLES[name]
        if LAYOUT[name][1]:
            return T.StructType([*schema.fields, T.StructField(PARTITION, T.DateType())])
        return schema

    def _ensure(self, name: str) -> None:
        """Create the table folder if absent; copy a rewritten table's seed once.

        Done on first use of each table, so a job pays only for the tables it touches.
        """
        if name in self._ready:
            return
        if name in VERSIONED:
            self.spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{self.path(name)}/versions")
            if self._version(name) is not None:
                self._ready.add(name)
                return
        writer_df = None
        if name in REWRITTEN and self.seed and name in self.seeded:
            writer_df = self._with_partition(name, self.spark.read.schema(TABLES[name]).parquet(table_path(self.seed, name)))
        if writer_df is None:
            writer_df = self.spark.createDataFrame([], self._stored_schema(name))
        self._ready.add(name)
        if name in VERSIONED:
            self._add_version(name, writer_df)
            return
        writer = writer_df.write.mode("ignore")
        if LAYOUT[name][1]:
            writer = writer.partitionBy(PARTITION)
        writer.parquet(self.path(name))

    def _version(self, name: str) -> tuple[int, str] | None:
        """Number and folder of the current version of a replaced table."""
        versions = self.spark.read.schema(VERSIONS).parquet(f"{self.path(name)}/versions")
        return versions.agg(F.max(F.struct("seq", "folder"))).first()[0]

    def _add_version(self, name: str, df: DataFrame) -> None:
        seq, folder = (self._version(name) or (0,))[0] + 1, uuid.uuid4().hex[:12]
        df.write.parquet(f"{self.path(name)}/{folder}")
        self.spark.createDataFrame([(seq, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path(name)}/versions")

    def _data_path(self, name: str) -> str:
        """Folder that holds the table's current files."""
        return f"{self.path(name)}/{self._version(name)[1]}" if name in VERSIONED else self.path(name)

    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        if LAYOUT[name][1]:
            return df.withColumn(PARTITION, utc_date("ingestion_ts"))
        return df

    # -- reads --------------------------------------------------------------
    def read(self, name: str, with_partition: bool = False) -> DataFrame:
        """The whole table: seed rows (for append-only tables) plus own rows."""
        self._ensure(name)
        own = self.read_own(name, with_partition)
        cols = own.columns
        if self.seed and name in self.seeded and name not in REWRITTEN:
            base = self.spark.read.schema(TABLES[name]).parquet(table_path(self.seed, name))
            base = self._with_partition(name, base) if with_partition else base
            return base.select(*cols).unionByName(own)
        return own

    def read_own(self, name: str, with_partition: bool = False) -> DataFrame:
        """Only the rows written into this warehouse (seed rows left out)."""
        self._ensure(name)
        schema = self._stored_schema(name) if with_partition else TABLES[name]
        own = self.spark.read.schema(self._stored_schema(name)).parquet(self._data_path(name)).select(*schema.names)
        return self._revised(own) if name == "raw_captures" else own

    def _revised(self, captures: DataFrame) -> DataFrame:
        """Stored captures, with those replaced whose first file arrived after a later one."""
        revisions = self.read("capture_revisions")
        if revisions.isEmpty():
            return captures
        latest = self._with_partition("raw_captures", first_per_id(revisions, "ingestion_id"))
        kept = captures.join(latest.select("ingestion_id"), "ingestion_id", "left_anti").select(*captures.columns)
        return kept.unionByName(latest.select(*captures.columns))

    # -- writes -------------------------------------------------------------
    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a staging folder of this run and read it back.

        The result no longer depends on the tables it was computed from, so
        it keeps its meaning after those tables are written.
        """
        path = self.staging_path(label)
        df.write.mode("error").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def staging_path(self, label: str) -> str:
        """A new folder for staged rows, deleted by :meth:`drop_staged`."""
        path = f"{self.root}/_staging/{self.run_id}/{label}-{uuid.uuid4().hex[:8]}"
        self._staged.append(path)
        return path

    def drop_staged(self) -> None:
        """Delete what this object has staged, once nothing reads it any more."""
        for path in self._staged:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._staged.clear()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, conformed to the declared schema (a NULL key fails the write)."""
        self._ensure(name)
        rows = self._with_partition(name, conform_table(df, TABLES[name], name))
        if LAYOUT[name][1]:
            rows.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(self.path(name))
        else:
            rows.write.mode("append").parquet(self._data_path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a whole table (one of :data:`VERSIONED`) with ``df``, which may read it."""
        self._ensure(name)
        self._add_version(name, conform_table(df, TABLES[name], name))
        return self.read(name)

    def overwrite_dates(self, name: str, df: DataFrame) -> None:
        """Rewrite only the capture dates present in ``df`` (dynamic partition overwrite)."""
        self._ensure(name)
        staged = self.stage(self._with_partition(name, conform_table(df, TABLES[name], name)), f"{name}-dates")
        # Rebalance by date: few files per date, while adaptive execution
        # still splits a date too large for one task.
        (
            staged.hint("rebalance", PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(self.path(name))
        )

    def report_rejects(self, step: str, rejected: DataFrame, key_cols: list[str]) -> DataFrame:
        """Record source keys an upsert refused (several rows for one key)."""
        key = F.to_json(F.struct(*key_cols))
        rows = rejected.select(F.lit(step).alias("step"), key.alias("key"), F.col("n").cast("bigint").alias("n"), F.lit(self.run_id).alias("run_id"))
        rows.write.mode("append").parquet(f"{self.root}/_rejects")
        return self.spark.read.schema(REJECTS).parquet(f"{self.root}/_rejects").filter(F.col("run_id") == self.run_id)
