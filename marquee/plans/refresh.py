"""The daily refresh: extract and mask the sources, load the raw layer, stage, build
and publish the marts, train the model and log the run; plus its checks and exports.

Each source folder has one lasting warehouse root under the session's workspace. Raw tables
are replaced in full; marts are written as new snapshots and published together only
after every one of them was written, so a failed run leaves the previous marts as
they were. Steps run in order and the first failure stops the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import dashboard, quality
from marquee.operators import marts as M
from marquee.operators import staging as S
from marquee.operators.raw import raw_table
from marquee.plans import model
from marquee.plans.batches import MART_SORT_KEYS
from marquee.plans.layers import OPERATIONAL
from marquee.sources import exports
from marquee.sources.schemas import RAW_SORT_KEYS
from marquee.sources.snapshots import new_token, publish, published, run_folder, warehouse_root, write_snapshot
from marquee.sources.tables import Tables, read_source


#: Stands between the paths of a mart and of its later changes in a publication.
NEXT_PATH = "\n"


def load_raw(spark: SparkSession, source_dir: str, root: str, table: str) -> DataFrame:
    """Extracts ``table`` with its declared schema, masks and types it, and replaces the raw
    table of ``root`` in full; returns the table read back."""
    written, path = _write_raw(spark, source_dir, root, table)
    publish(spark, root, "raw", {table: path})
    return written


def _write_raw(spark: SparkSession, source_dir: str, root: str, table: str) -> tuple[DataFrame, str]:
    path = f"{root}/raw/{table}/v={new_token()}"
    extract = read_source(spark, table, source_dir)
    return write_snapshot(raw_table(extract, table), path, RAW_SORT_KEYS[table]), path


def load_all_raw(spark: SparkSession, source_dir: str, root: str) -> dict[str, DataFrame]:
    """Loads the four raw tables and publishes them as the current raw layer."""
    raw = {t: _write_raw(spark, source_dir, root, t) for t in OPERATIONAL}
    publish(spark, root, "raw", {t: path for t, (_, path) in raw.items()})
    return {t: df for t, (df, _) in raw.items()}


def build_and_publish_marts(spark: SparkSession, root: str, raw: dict[str, DataFrame],
                            as_of: _dt.datetime = M.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Publishes the staging views over ``raw``, writes the four marts as new snapshots
    and publishes them together; returns the marts read back."""
    views = S.publish_views(raw)
    token = new_token()
    written, paths = {}, {}
    for name, mart in M.build_all(views, as_of).items():
        paths[name] = f"{root}/marts/{name}/v={token}"
        written[name] = write_snapshot(mart, paths[name], MART_SORT_KEYS[name])
    publish(spark, root, "mart", paths, token)
    return written


def published_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The marts a refresh under ``root`` published last, for dashboards and ad-hoc SQL
    to read without rebuilding them; empty when nothing was published. Rows that
    were changed since the last full refresh take the place of those with the same key."""
    marts = {}
    for name, paths in published(spark, root, "mart").items():
        mart, *changes = [spark.read.parquet(path) for path in paths.split(NEXT_PATH)]
        for changed in changes:
            mart = mart.join(changed.select(*MART_SORT_KEYS[name]), MART_SORT_KEYS[name], "left_anti") \
                .select(*mart.columns).unionByName(changed.select(*mart.columns))
        marts[name] = mart
    return marts


def _load_raw_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return load_raw(spark, source_dir, warehouse_root(spark, source_dir), table)
    job.__name__ = f"load_raw_{table}"
    job.__doc__ = f"Full extract of {table} into the raw layer; returns the raw table."
    return job


load_raw_users = _load_raw_job("users")
load_raw_movies = _load_raw_job("movies")
load_raw_watched_movies = _load_raw_job("watched_movies")
load_raw_ratings = _load_raw_job("ratings")


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the raw layer, publishes the staging views and the four marts; one row per
    mart with its row count."""
    root = warehouse_root(spark, source_dir)
    marts = build_and_publish_marts(spark, root, load_all_raw(spark, source_dir, root))
    rows = [(name, df.count()) for name, df in marts.items()]
    return spark.createDataFrame(rows, "mart string, row_count bigint")


def refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the four marts and computes all charts from them. Every chart reads the files of this
    publication, so they agree with each other whatever happens to the source tables."""
    build_marts(spark, source_dir)
    return dashboard.chart_values(published_marts(spark, warehouse_root(spark, source_dir)))


def confirm_published_marts(spark: SparkSession, root: str) -> DataFrame:
    """Each mart's row count as published under ``root``, and whether it has rows. A mart that was
    never published counts 0."""
    marts = published_marts(spark, root)
    counts = [(name, marts[name].count() if name in marts else 0) for name in MART_SORT_KEYS]
    return spark.createDataFrame([(name, n, n > 0) for name, n in counts], "mart string, row_count bigint, ok boolean")


def check_marts_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the marts, then reads what readers get and tells which marts have rows."""
    build_marts(spark, source_dir)
    return confirm_published_marts(spark, warehouse_root(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the source, raw, staging and mart tables, counted as written."""
    root = run_folder(spark, "table_counts")
    t = Tables(spark, source_dir)
    raw = load_all_raw(spark, source_dir, root)
    marts = build_and_publish_marts(spark, root, raw)
    staged = {view: build(raw[table]) for table, (view, build) in S.STAGING.items()}
    return quality.table_counts({
        "source": {name: t[name] for name in OPERATIONAL},
        "raw": raw,
        "staging": staged,
        "mart": marts,
    })


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quality.check_constraints(t.users, t.movies, t.watched_movies, t.ratings)


def export_user_records(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'export_users')}/users"
    return exports.export_records(Tables(spark, source_dir).users, "user", path)


def export_movie_records(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'export_movies')}/movies"
    return exports.export_records(Tables(spark, source_dir).movies, "movie", path)


def daily_refresh(spark: SparkSession, source_dir: str,
                  as_of: _dt.datetime | None = None) -> DataFrame:
    """The end-to-end daily job; one summary row per written table.

    Masking happens inside the raw load, before anything is written. A rerun after a
    failure rebuilds every output in full; readers keep the tables published before.
    """
    today = _dt.datetime.now(_dt.timezone.utc).date()
    as_of = as_of or _dt.datetime.combine(today, _dt.time())
    root = warehouse_root(spark, source_dir)
    raw = load_all_raw(spark, source_dir, root)
    marts = build_and_publish_marts(spark, root, raw, as_of)
    run = model.train_on(spark, marts["mart_user_movie_matrix"], root).first()
    rows = [(f"raw_{name}", df.count()) for name, df in raw.items()]
    rows += [(name, df.count()) for name, df in marts.items()]
    rows += [("user_factors", run["num_users"]), ("movie_factors", run["num_movies"]), ("model_runs", 1)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
