"""Non-negative matrix factorisation of the sparse interaction matrix.

V is a long table ``(user_id, movie_id, value)``; cells not listed are 0 and count in
the objective. The fit minimises ``||V - W H||^2`` over all cells with coordinate
descent on one factor at a time (hierarchical alternating least squares): with
``G = Hᵀ H`` (k x k) and ``B = V H`` (one k-vector per user), each coordinate ``t`` of a
user row moves to ``max(0, w_t - (w · G_t - B_t) / G_tt)``, in order ``t = 0..k-1``.
Only ``G`` (k x k) reaches the driver. V and the factor of its longer side, mostly the users,
are stored in buckets of that side's key. Its step then moves nothing but the other factor, and
the other side's step sends one partial sum per row and bucket, however many cells there are.
``B`` is a join of V with the other factor and a grouped sum, and the row update is a vectorised NumPy map over Arrow batches that runs
``sweeps`` passes over the coordinates with the same ``G`` and ``B`` (accelerated HALS;
Gillis and Glineur, 2012).

The fit stops after ``max_iter`` iterations or when the squared error over all cells
improves by no more than ``tol`` relative to the previous iteration. That error needs
no extra pass: ``Σv² - 2 Σ_movies h·c + <WᵀW, HᵀH>``, where ``c = Vᵀ W`` is the cross
product the movie half-step computes anyway. The summed absolute projected gradient
of each iteration is kept as a diagnostic.

The start is ``sqrt(mean(V) / k) * |N(0, 1)|`` per entry, with the normal draw derived
from a hash of (seed, side, id, component), so it does not depend on partitioning.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.scores import dot
from marquee.sources.snapshots import materialize_at, remove_table, stored_at

RANK_CAP = 10
MAX_ITER = 200
TOL = 1e-4
SEED = 42
# Coordinate sweeps per half-step. With G and B fixed a repeated sweep costs no Spark
# work, and three reach the stopping rule in fewer (expensive) alternations.
SWEEPS = 3


def interaction_matrix(matrix_mart: DataFrame) -> DataFrame:
    """Stored cells of the training matrix: mean non-NULL score per (user, movie).

    Zero scores stay stored cells (an unrated watch still names its user and movie).
    """
    return (matrix_mart.where(F.col("interaction_score").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.avg("interaction_score").alias("value")))


def matrix_stats(v: DataFrame) -> DataFrame:
    """Users, movies, cells, stored non-zero cells and sparsity of the matrix."""
    out = v.agg(F.count_distinct("user_id").alias("num_users"),
                F.count_distinct("movie_id").alias("num_movies"),
                F.count_if(F.col("value") != 0).alias("nonzero"))
    cells = F.col("num_users") * F.col("num_movies")
    return out.select(F.col("num_users").cast("bigint"), F.col("num_movies").cast("bigint"),
                      cells.cast("bigint").alias("cells"), F.col("nonzero").cast("bigint"),
                      (F.lit(1.0) - F.try_divide(F.col("nonzero"), cells)).alias("sparsity"))


class RankError(ValueError):
    """The matrix is too small to factorise."""


def choose_rank(num_users: int, num_movies: int, cap: int = RANK_CAP) -> int:
    """``min(cap, min(users, movies) - 1)``; fails when that is below 1."""
    k = min(cap, min(num_users, num_movies) - 1)
    if k < 1:
        raise RankError(f"cannot factorise a {num_users}x{num_movies} matrix: rank {k} < 1 "
                        "(need at least two users and two movies)")
    return k


@dataclass
class Factors:
    """Fitted factors: ``users (user_id, features)`` and ``movies (movie_id, features)``."""

    users: DataFrame
    movies: DataFrame
    k: int
    iterations: int = 0
    violations: list[float] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)


def _normal_draw(seed: int, side: str, key: str, t: int):
    """A standard normal value from two hashed uniforms (Box-Muller)."""
    mask = F.lit((1 << 53) - 1)
    scale = float(1 << 53)
    u1 = (F.xxhash64(F.lit(seed), F.lit(side), F.col(key), F.lit(t), F.lit(1)).bitwiseAND(mask) + 0.5) / scale
    u2 = (F.xxhash64(F.lit(seed), F.lit(side), F.col(key), F.lit(t), F.lit(2)).bitwiseAND(mask) + 0.5) / scale
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_start(ids: DataFrame, key: str, side: str, k: int, scale: float, seed: int) -> DataFrame:
    """Non-negative start ``scale * |N(0, 1)|`` for every id."""
    entries = [F.lit(scale) * F.abs(_normal_draw(seed, side, key, t)) for t in range(k)]
    return ids.select(key, F.array(*entries).alias("features"))


def gram(factors: DataFrame, k: int) -> np.ndarray:
    """``Σ f fᵀ`` over the rows of a factor table (k x k), computed as k(k+1)/2 sums."""
    f = F.col("features")
    sums = [F.sum(f[i] * f[j]).alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    row = factors.agg(*sums).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    return g


def _half_step_sql(cells: str, mine: str, other: str, my_key: str, other_key: str, k: int,
                   broadcast_other: bool) -> str:
    """One row for each of this side: its current features and ``b = Σ value * other features``
    over its cells. Tables stored in the same buckets are joined where they lie, so the step
    shuffles nothing when the cells are in buckets of ``my_key`` and the other factor is
    broadcast. When cells and the other factor are in buckets of ``other_key``, it shuffles
    one partial sum per row and bucket, and this side's factor."""
    hint = "BROADCAST" if broadcast_other else "SHUFFLE_HASH"
    # Sums of single numbers: Spark then aggregates by hashing, while an array in the
    # aggregation would make it sort all cells.
    sums = ", ".join(f"sum(c.value * o.features[{t}])" for t in range(k))
    return f"""
        SELECT /*+ SHUFFLE_HASH(m) */ m.{my_key}, m.features, s.b
        FROM (
          SELECT /*+ {hint}(o) */ c.{my_key}, array({sums}) AS b
          FROM {cells} c JOIN {other} o ON c.{other_key} = o.{other_key}
          GROUP BY c.{my_key}
        ) s JOIN {mine} m ON s.{my_key} = m.{my_key}"""


def _as_matrix(column: pa.Array, n: int, k: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(n, k)


def _row_update(g: np.ndarray, key: str, sweeps: int = 1):
    """The coordinate update of a batch of rows given the other side's Gram matrix.

    Besides the updated rows, every batch emits one summary row with a NULL key whose
    ``features`` hold the batch's partial Gram matrix of the new rows (row-major k x k),
    its summed violation and its summed ``new row · b``, so neither the next Gram matrix
    nor the loss needs a separate pass over the factor.
    """
    k = g.shape[0]

    def update(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            w = _as_matrix(batch.column("features"), n, k).copy()
            b = _as_matrix(batch.column("b"), n, k)
            violation = np.zeros(n)
            for sweep in range(sweeps):
                for t in range(k):
                    grad = w @ g[t] - b[:, t]
                    if sweep == 0:
                        pg = np.where(w[:, t] == 0, np.minimum(grad, 0.0), grad)
                        violation += np.abs(pg)
                    if g[t, t] != 0:
                        w[:, t] = np.maximum(w[:, t] - grad / g[t, t], 0.0)
            summary = np.concatenate([(w.T @ w).ravel(), [violation.sum(), float(np.sum(w * b))]])
            values = np.concatenate([w.ravel(), summary])
            offsets = np.append(np.arange(0, (n + 1) * k, k), n * k + summary.size).astype(np.int32)
            keys = pa.concat_arrays([batch.column(key).combine_chunks()
                                     if isinstance(batch.column(key), pa.ChunkedArray) else batch.column(key),
                                     pa.nulls(1, pa.int64())])
            feats = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            yield pa.RecordBatch.from_arrays([keys, feats], [key, "features"])

    return update


def _half_step(spark, sql: str, my_key: str, g_other: np.ndarray, k: int, sweeps: int = 1) -> DataFrame:
    schema = T.StructType([T.StructField(my_key, T.LongType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    joined = spark.sql(sql)
    return joined.mapInArrow(_row_update(g_other, my_key, sweeps), schema)


def _settle(df: DataFrame, key: str, k: int, buckets: int) -> tuple[DataFrame, str, np.ndarray, float, float]:
    """Writes an updated factor as a table in the checkpoint folder, which also truncates
    the plan (each half-step would otherwise nest both previous factors' plans); returns the
    factor rows, the table's folder, the summed Gram matrix, violation and ``Σ new row · b``."""
    df, path = materialize_at(df, key, buckets)
    parts = (df.where(F.col(key).isNull())
             .selectExpr("posexplode(features) AS (pos, x)")
             .groupBy("pos").sum("x").collect())
    total = np.zeros(k * k + 2)
    for r in parts:
        total[r[0]] = r[1]
    rows = df.where(F.col(key).isNotNull())
    return rows, path, total[:k * k].reshape(k, k), float(total[k * k]), float(total[k * k + 1])


BROADCAST_FACTOR_BYTES = 256 * 1024 * 1024
#: Factor rows of a bucket, which a task holds at once.
ROWS_PER_BUCKET = 2_000_000


def nmf_fit(v: DataFrame, k: int, max_iter: int = MAX_ITER, tol: float = TOL,
            seed: int = SEED, sweeps: int = SWEEPS) -> Factors:
    """Fits non-negative ``W`` (users x k) and ``H`` (movies x k) to all cells of ``v``.

    Each half-step is one SQL aggregation over stored inputs (registered as temp views under
    names unique to this fit) followed by the vectorised row update. A factor table is removed
    once the next one has taken its place. The shorter factor is broadcast to the cells when its
    size, measured from its row count, is below ``BROADCAST_FACTOR_BYTES``; otherwise that join
    shuffles.
    """
    spark = v.sparkSession
    cells = v.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                     F.col("value").cast("double"))
    stats = cells.agg(F.count_distinct("user_id").alias("nu"), F.count_distinct("movie_id").alias("nm"),
                      F.sum("value").alias("total"),
                      F.sum(F.col("value") * F.col("value")).alias("vv")).first()
    mean = float(stats["total"] or 0.0) / float(stats["nu"] * stats["nm"])
    vv = float(stats["vv"] or 0.0)
    scale = math.sqrt(mean / k)
    longer, shorter = max(stats["nu"], stats["nm"]), min(stats["nu"], stats["nm"])
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(longer / ROWS_PER_BUCKET))
    by_user = stats["nu"] >= stats["nm"]
    w_buckets, h_buckets = (buckets, 0) if by_user else (0, buckets)
    broadcast = shorter * 8 * (k + 4) <= BROADCAST_FACTOR_BYTES
    cells, cells_path = materialize_at(cells, "user_id" if by_user else "movie_id", buckets)
    w, w_path = materialize_at(random_start(cells.select("user_id").distinct(), "user_id", "user", k, scale, seed),
                               "user_id", w_buckets)
    h, h_path = materialize_at(random_start(cells.select("movie_id").distinct(), "movie_id", "movie", k, scale, seed),
                               "movie_id", h_buckets)
    g_h = gram(h, k)
    prefix = f"_marquee_nmf_{uuid.uuid4().hex[:12]}"
    names = {n: f"{prefix}_{n}" for n in ("cells", "w", "h")}
    cells.createOrReplaceTempView(names["cells"])
    user_sql = _half_step_sql(names["cells"], names["w"], names["h"], "user_id", "movie_id", k,
                              by_user and broadcast)
    movie_sql = _half_step_sql(names["cells"], names["h"], names["w"], "movie_id", "user_id", k,
                               not by_user and broadcast)
    history: list[float] = []
    losses: list[float] = []
    iterations = 0
    try:
        for it in range(1, max_iter + 1):
            iterations = it
            w.createOrReplaceTempView(names["w"])
            h.createOrReplaceTempView(names["h"])
            old = w_path, h_path
            w, w_path, g_w, viol_w, _ = _settle(
                _half_step(spark, user_sql, "user_id", g_h, k, sweeps), "user_id", k, w_buckets)
            w.createOrReplaceTempView(names["w"])
            h, h_path, g_h, viol_h, hc = _settle(
                _half_step(spark, movie_sql, "movie_id", g_w, k, sweeps), "movie_id", k, h_buckets)
            for path in old:
                remove_table(spark, path)
            history.append(viol_w + viol_h)
            losses.append(max(0.0, vv - 2.0 * hc + float(np.sum(g_w * g_h))))
            if len(losses) > 1 and losses[-2] - losses[-1] <= tol * max(losses[-2], 1e-300):
                break
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)
        remove_table(spark, cells_path)
    w, h = (stored_at(f, path).where(F.col(key).isNotNull())
            for f, path, key in ((w, w_path, "user_id"), (h, h_path, "movie_id")))
    return Factors(w, h, k, iterations, history, losses)


def reconstruction_metrics(v: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """RMSE, MAE and Frobenius error of ``users x movies`` factors over every cell of
    their axes, zeros included, without forming the dense product.

    With ``p = w · h >= 0`` and sums over the stored cells on the axes:
    ``Σ(v-p)² = Σv² - 2Σvp + Σ_{t,s} (WᵀW)_{ts} (HᵀH)_{ts}`` and
    ``Σ|v-p| = Σ(|v-p| - p) + (Σw)·(Σh)``.
    """
    users = users.select("user_id", "features")
    movies = movies.select("movie_id", "features")
    k_row = users.select(F.max(F.size("features"))).first()[0]
    k = int(k_row or 0)
    nu = users.select("user_id").distinct().count()
    nm = movies.select("movie_id").distinct().count()
    cells = nu * nm
    g_w, g_h = gram(users, k), gram(movies, k)
    sum_w = np.array(users.agg(*[F.sum(F.col("features")[t]) for t in range(k)]).first(), dtype=float) \
        if k else np.zeros(0)
    sum_h = np.array(movies.agg(*[F.sum(F.col("features")[t]) for t in range(k)]).first(), dtype=float) \
        if k else np.zeros(0)
    stored = (v.join(users.withColumnRenamed("features", "w"), "user_id")
              .join(movies.withColumnRenamed("features", "h"), "movie_id")
              .withColumn("p", dot("w", "h")))
    agg = stored.agg(F.sum(F.col("value") * F.col("value")).alias("vv"),
                     F.sum(F.col("value") * F.col("p")).alias("vp"),
                     F.sum(F.abs(F.col("value") - F.col("p")) - F.col("p")).alias("ab")).first()
    vv, vp, ab = (float(agg[c] or 0.0) for c in ("vv", "vp", "ab"))
    squared = max(0.0, vv - 2.0 * vp + float(np.sum(g_w * g_h)))
    absolute = ab + float(np.dot(np.nan_to_num(sum_w), np.nan_to_num(sum_h)))
    spark = v.sparkSession
    if cells == 0:
        row = (0, None, None, None)
    else:
        row = (cells, math.sqrt(squared / cells), absolute / cells, math.sqrt(squared))
    return spark.createDataFrame([row], "cells bigint, rmse double, mae double, reconstruction_error double")
