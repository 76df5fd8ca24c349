"""Reading the project's tables and writing to existing tables.

Tables live as ``<name>.parquet`` under one folder. Sinks never create or
replace a target they are told to append to: the target must exist.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "order_messages"
ARCHIVE_LINES = "archive_lines"
BACKFILL = "backfill_events"
LIVE_ORDERS = "live_orders"
TYPE_REPORTS = "type_reports"
BROKER_RECORDS = "broker_records"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def keep_unions_apart(spark: SparkSession) -> None:
    """Turn off a setting of Spark 4.1 that can group the rows of a union wrongly.

    With it, a union of frames partitioned alike counts as partitioned too, even if a part
    is dealt out anew at run time; a later grouping by that key then splits its groups.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored (Parquet, schema from the file)."""
    keep_unions_apart(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def require_text(value: str | None, what: str) -> str:
    """Validate a required path or table argument."""
    if value is None or not str(value).strip():
        raise ValueError(f"{what} is required")
    return str(value)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def require_table(spark: SparkSession, table: str) -> None:
    """Fail when a sink table does not exist; sinks never create one."""
    require_text(table, "table")
    if not table_exists(spark, table):
        raise ValueError(f"table {table!r} does not exist; create it before writing to it")


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows to an existing catalog table, binding columns by name.

    ``insertInto`` binds by position, so the frame is first put in the
    target's column order; it fails on a missing table instead of creating it.
    """
    spark = df.sparkSession
    require_table(spark, table)
    target_cols = spark.table(table).columns
    missing = [c for c in target_cols if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing} of table {table!r}")
    df.select(*target_cols).write.insertInto(table)


def table_storage(spark: SparkSession, table: str) -> tuple[str | None, str | None]:
    """(provider, location) of a catalog table, from its extended description."""
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return (info.get("Provider") or "").lower() or None, info.get("Location")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, which is then set as its checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    keep_unions_apart(spark)
    work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works for any store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist), in one listing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller wrote itself in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


__all__ = [
    "MESSAGES", "ARCHIVE_LINES", "BACKFILL", "LIVE_ORDERS", "TYPE_REPORTS", "BROKER_RECORDS",
    "table_path", "keep_unions_apart", "read_table", "require_text", "table_exists", "require_table",
    "append_to_table", "table_storage", "work_dir", "scratch_path", "cut_lineage", "path_exists", "list_names",
    "delete_folder",
]
