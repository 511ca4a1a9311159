"""The warehouse layers one by one: masking, staging views and stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.masking import mask_email as _mask_email
from marquee.functions.masking import mask_name
from marquee.operators import marts as M
from marquee.plans.batches import MART_SORT_KEYS
from marquee.plans.layers import Warehouse
from marquee.sources.snapshots import new_token, publish, warehouse_root, write_snapshot


def mask_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's email as a 16-character SHA-256 hex prefix."""
    users = Warehouse(spark, source_dir).source("users")
    return users.select("user_id", _mask_email("email").alias("email_hash"))


def mask_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's first and last name with all but the first character starred."""
    users = Warehouse(spark, source_dir).source("users")
    return users.select("user_id", mask_name("first_name").alias("first_name_masked"),
                        mask_name("last_name").alias("last_name_masked"))


def _staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Registers a staging view under its name and returns it."""
    view = Warehouse(spark, source_dir).stage(name)
    view.createOrReplaceTempView(name)
    return view


def _stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Writes a mart as the current one of the source folder and returns it read back."""
    root = warehouse_root(spark, source_dir)
    path = f"{root}/marts/{name}/v={new_token()}"
    mart = write_snapshot(Warehouse(spark, source_dir).marts[name], path, MART_SORT_KEYS[name])
    publish(spark, root, "mart", {name: path})
    return mart


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users staging view over the raw layer."""
    return _staged(spark, source_dir, "stg_users")


def stg_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movies staging view over the raw layer."""
    return _staged(spark, source_dir, "stg_movies")


def stg_watched_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watches staging view over the raw layer."""
    return _staged(spark, source_dir, "stg_watched_movies")


def stg_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings staging view over the raw layer."""
    return _staged(spark, source_dir, "stg_ratings")


def _interactions(spark, source_dir, build):
    s = Warehouse(spark, source_dir).staged
    return build(s["stg_watched_movies"], s["stg_ratings"], s["stg_users"], s["stg_movies"])


def watched_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged watch with its rating, names and interaction score."""
    return _interactions(spark, source_dir, M.watched_interactions)


def rated_only_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ratings without a watch, with their interaction score."""
    return _interactions(spark, source_dir, M.rated_only_interactions)


def mart_user_movie_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The interaction mart: one row per watched or rated pair."""
    return _stored(spark, source_dir, "mart_user_movie_matrix")


def mart_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user mart: distinct movies watched and rated, and mean rating."""
    return _stored(spark, source_dir, "mart_users")


def mart_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie mart: distinct viewers and raters, and mean user rating."""
    return _stored(spark, source_dir, "mart_movies")


def mart_ratings_aggregated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rated movie: ratings, mean, likes and like percentage."""
    return _stored(spark, source_dir, "mart_ratings_aggregated")
