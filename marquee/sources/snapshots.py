"""Where jobs write, and how they replace and publish tables.

There is no table format with atomic overwrite on the classpath, so every write goes to
a fresh folder and readers are pointed at it afterwards:

* ``write_snapshot`` replaces one table in full at a new path and returns it read back;
* ``publish`` records a set of snapshot paths as the current version of a layer, after
  all of them were written, so readers never see a partly built layer;
* ``published`` resolves the current path of a table.

A manifest is one small JSON file per publication under ``<root>/_published/<layer>``;
the newest token of a table wins. Spark ignores the ``_temporary`` folders of writes in progress.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.marquee.warehouse"


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.marquee.warehouse`` or the SQL warehouse."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marquee"
    return root.rstrip("/")


def new_token() -> str:
    """A sortable, unique name for a run or a snapshot version."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{workspace(spark)}/{job}/{new_token()}"


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The lasting folder for what is built from ``source_dir``: raw tables, marts, models."""
    place = source_dir.rstrip("/")
    name = hashlib.sha256(place.encode()).hexdigest()[:12]
    return f"{workspace(spark)}/warehouse/{place.rsplit('/', 1)[-1]}-{name}"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the session's checkpoint folder, setting one under the workspace if unset.

    On a cluster one of the two has to be named, since the default is a folder of one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.conf.get(WORKSPACE_CONF, None) and sc.master.split("[")[0] != "local":
        raise ValueError(f"set spark.checkpoint.dir or {WORKSPACE_CONF} to a folder that all machines share")
    target = configured or f"{workspace(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the session's checkpoint folder and returns
    it read back: one job, flat lineage, and a scan with real size statistics. The table is
    removed when the application ends."""
    return materialize_at(df)[0]


def materialize_at(df: DataFrame, key: str | None = None, buckets: int = 0) -> tuple[DataFrame, str]:
    """``materialize``, and the new folder of the table, for ``remove_table``.

    With ``buckets``, rows are stored in so many buckets of ``key``. Joins and sums by that key
    then leave them where they are, as long as the table is not removed or released by ``stored_at``.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/marquee-tables/{new_token()}"
    if buckets:
        df.repartition(buckets, key).write.mode("errorifexists").bucketBy(buckets, key).format("parquet") \
            .option("path", path).saveAsTable(_bucketed_name(path))
    else:
        df.write.mode("errorifexists").parquet(path)
    folder, files = _folder(spark, path)
    files.deleteOnExit(folder)
    return spark.table(_bucketed_name(path)) if buckets else spark.read.schema(df.schema).parquet(path), path


def _bucketed_name(path: str) -> str:
    """The catalogue's name for the buckets at ``path``; the catalogue knows which rows lie where."""
    return "marquee_" + path.rsplit("/", 1)[-1].replace("-", "_").lower()


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """The table that ``materialize_at`` wrote to ``path`` as plain files, with the columns of ``df``.
    If it has buckets, the catalogue forgets them."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_bucketed_name(path)}")
    return spark.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop objects."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def remove_table(spark: SparkSession, path: str) -> None:
    """Removes a table that ``materialize_at`` wrote in this run and nothing reads any more."""
    spark.sql(f"DROP TABLE IF EXISTS {_bucketed_name(path)}")
    folder, files = _folder(spark, path)
    files.delete(folder, True)


def write_snapshot(df: DataFrame, path: str, sort_by: list[str] | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as a new table at ``path`` (which must not exist) and returns it
    read back. Tables are replaced by writing a new snapshot and publishing it, so a
    write never deletes anything.

    Rows are sorted within each file by ``sort_by`` so Parquet min/max statistics let
    later scans skip row groups. An empty input still leaves a readable, empty table.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, root: str, layer: str, tables: dict[str, str],
            token: str | None = None) -> str:
    """Makes ``tables`` (name to snapshot path) the current version of ``layer``."""
    token = token or new_token()
    rows = [(name, path) for name, path in sorted(tables.items())]
    manifest = spark.createDataFrame(rows, "table_name string, path string").coalesce(1)
    manifest.write.mode("errorifexists").json(f"{root}/_published/{layer}/token={token}")
    return token


def published(spark: SparkSession, root: str, layer: str) -> dict[str, str]:
    """Current snapshot path of every table of ``layer``; empty if never published."""
    try:
        manifests = spark.read.schema("table_name string, path string, token string") \
            .json(f"{root}/_published/{layer}")
    except AnalysisException as error:
        if is_missing(error):
            return {}
        raise
    rows = manifests.groupBy("table_name").agg(F.max_by("path", "token").alias("path")).collect()
    return {r.table_name: r.path for r in rows}
