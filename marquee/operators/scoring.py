"""Exact top-N scoring of every user against every movie of a factor model.

Scoring all pairs cannot be shuffled pair by pair, so it is blocked: movies are hashed
into tiles, users into groups, and each (tile, group) block is one partition. Its task
holds the tile's movie factors and streams the group's users past them in Arrow batches,
so a group may be large: each movie is copied once per group, each user once per tile.
Within a block, most pairs are ruled out by bounds (see ``dot_search``), the more so the
larger the tile. A user's excluded movies travel with its row as the ids of that tile only.
The id alone tells the tile, so they are not joined to the movies. The per-tile winners are
merged with a per-user ``row_number`` that Spark limits map-side.

Scores are summed in feature order, exactly like the SQL dot product, so ties and
values agree with the row-wise formula; ties go to the lower ``movie_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.dot_search import Items
from marquee.operators.ranking import top_n

MOVIES_PER_TILE = 524_288
USERS_PER_GROUP = 262_144
#: Users for whom a task looks at once.
USERS_AT_ONCE = 16_384
SCORE_SCHEMA = "user_id long, movie_id long, score double"


def _as_matrix(features: pa.Array) -> np.ndarray:
    lengths = pc.unique(pc.list_value_length(features)).to_pylist()
    if len(lengths) != 1 or lengths[0] is None:
        raise ValueError(f"factors of one model have different numbers of features: {lengths}")
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), lengths[0])


def _best_movies(users: pa.RecordBatch, mids: np.ndarray, movies: Items, n: int) -> pa.RecordBatch:
    """The ``n`` best of ``movies``, whose ids ``mids`` ascend, for each row of ``users``."""
    w = _as_matrix(users.column("features"))
    if w.shape[1] != movies.vectors.shape[1]:
        raise ValueError(f"user factors have {w.shape[1]} features, movie factors {movies.vectors.shape[1]}")
    excluded = users.column("excluded")
    lengths = pc.fill_null(pc.list_value_length(excluded), 0).to_numpy(zero_copy_only=False)
    hidden = excluded.flatten().to_numpy(zero_copy_only=False)
    place = np.minimum(np.searchsorted(mids, hidden), len(mids) - 1)
    known = mids[place] == hidden  # excluded movies may be unknown to the model
    row, movie, score = movies.best(w, n, (np.repeat(np.arange(len(w)), lengths)[known], place[known]))
    ids = users.column("id").to_numpy(zero_copy_only=False)
    return pa.record_batch({"user_id": ids[row], "movie_id": mids[movie], "score": score})


def _score_block(n: int, places: int | None, users_at_once: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, tile = [], [], None
        for batch in batches:  # all movies come before the first user
            movies = pc.sum(pc.invert(batch.column("is_user"))).as_py() or 0
            if movies:
                part = batch.slice(0, movies)
                ids.append(part.column("id").to_numpy(zero_copy_only=False))
                factors.append(_as_matrix(part.column("features")))
            if movies == batch.num_rows or not ids:
                continue
            if tile is None:
                tile = np.concatenate(ids), Items(np.concatenate(factors), places)
            for at in range(movies, batch.num_rows, users_at_once):
                yield _best_movies(batch.slice(at, min(users_at_once, batch.num_rows - at)), *tile, n)

    return run


def scoring_blocks(users: DataFrame, movies: DataFrame, exclude: DataFrame | None, tiles: int,
                   groups: int) -> DataFrame:
    """Every movie once per user group and every user once per movie tile, as rows
    (block, is_user, id, features, excluded)."""
    tile_of = F.pmod(F.xxhash64(F.col("movie_id").cast("bigint")), F.lit(tiles)).cast("int")
    group_of = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = (F.col("tile") * groups + F.col("grp")).alias("block")

    tiled = movies.select("movie_id", "features", tile_of.alias("tile"))
    user_rows = users.select("user_id", "features", group_of.alias("grp"), every(tiles).alias("tile"))
    no_ids = F.lit(None).cast("array<bigint>").alias("excluded")
    if exclude is None:
        user_rows = user_rows.select("*", no_ids)
    else:
        hidden = exclude.select("user_id", F.col("movie_id").cast("bigint").alias("movie_id"), tile_of.alias("tile")) \
            .groupBy("user_id", "tile").agg(F.collect_set("movie_id").alias("excluded"))
        user_rows = user_rows.join(hidden, ["user_id", "tile"], "left")
    return tiled.select("*", every(groups).alias("grp")) \
        .select(block, F.lit(False).alias("is_user"), F.col("movie_id").alias("id"), "features", no_ids) \
        .unionByName(user_rows.select(block, F.lit(True).alias("is_user"), F.col("user_id").alias("id"),
                                      "features", "excluded"))


def top_n_scores(user_factors: DataFrame, movie_factors: DataFrame, n: int = 5,
                 exclude: DataFrame | None = None, movies_per_tile: int = MOVIES_PER_TILE,
                 users_per_group: int = USERS_PER_GROUP, places: int | None = None,
                 users_at_once: int = USERS_AT_ONCE) -> DataFrame:
    """Each user's ``n`` best movies by ``w · h`` among movies not in ``exclude``.

    ``user_factors (user_id, features)``, ``movie_factors (movie_id, features)`` and
    ``exclude (user_id, movie_id)``. Returns ``user_id, rank, movie_id, score``. With ``places``,
    scores are compared after rounding to so many decimal places. There are at least as many
    blocks as the session has cores.
    """
    cores = user_factors.sparkSession.sparkContext.defaultParallelism
    tiles = max(1, math.ceil(movie_factors.count() / movies_per_tile))
    groups = max(math.ceil(user_factors.count() / users_per_group), math.ceil(cores / tiles))
    scored = scoring_blocks(user_factors, movie_factors, exclude, tiles, groups) \
        .repartitionById(tiles * groups, F.col("block")).sortWithinPartitions("is_user", "id") \
        .select("is_user", "id", "features", "excluded") \
        .mapInArrow(_score_block(n, places, users_at_once), SCORE_SCHEMA)
    compared = F.col("score") if places is None else F.round("score", places)
    best = top_n(scored, ["user_id"], [compared.desc(), F.col("movie_id").asc()], n)
    return best.select("user_id", F.col("rank").cast("int"), "movie_id", "score")
