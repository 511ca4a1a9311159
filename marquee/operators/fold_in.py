"""Factors for users that a model was trained without, from what they rated since.

The movie factors stay as they are. A new user's factors are the non-negative ``w`` with the
least ``Σ (v - w · h)²`` over all movies of the model, zeros included. With ``G = Σ h hᵀ`` over
these movies, which all users share, and ``b = Σ v h`` over the user's own cells, that is the
least ``w G w - 2 b w``. So a user needs one row of length k, whatever the number of movies, and
cells are summed where they lie before they move.

``non_negative_solutions`` solves it exactly for many users at once with the active-set method
of Lawson and Hanson: users whose factors are positive in the same places share one system of
equations (Van Benthem and Keenan, 2004).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.factorization import gram
from marquee.operators.runs import Model

#: A factor only becomes positive if that lowers the error by more than rounding would.
TOLERANCE = 1e-12


def _solve_free(g: np.ndarray, b: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The least error of each row of ``b`` where only the ``free`` factors may differ from 0."""
    solved = np.zeros_like(b)
    supports, of = np.unique(free, axis=0, return_inverse=True)
    of = of.ravel()
    for number, support in enumerate(supports):
        if support.any():
            rows = np.flatnonzero(of == number)
            part = np.linalg.pinv(g[np.ix_(support, support)], hermitian=True)
            solved[np.ix_(rows, support)] = b[np.ix_(rows, support)] @ part
    return solved


def non_negative_solutions(g: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``b`` the ``w >= 0`` with the least ``w g w - 2 b w``."""
    n, k = b.shape
    w, free = np.zeros((n, k)), np.zeros((n, k), bool)
    small = TOLERANCE * np.abs(b).max(axis=1, initial=0)
    for _ in range(10 * k):  # each round lowers the error, and few are needed
        gain = np.where(free, -np.inf, b - w @ g)
        enter = gain.argmax(axis=1)
        open_ = np.flatnonzero(gain[np.arange(n), enter] > small)
        if not len(open_):
            break
        free[open_, enter[open_]] = True
        while len(open_):
            aim = _solve_free(g, b[open_], free[open_])
            below = free[open_] & (aim < 0)
            done = ~below.any(axis=1)
            w[open_[done]] = aim[done]
            open_, aim, below = open_[~done], aim[~done], below[~done]
            if len(open_):  # go towards the aim until the first factor reaches 0, and fix it there
                now = w[open_]
                way = np.divide(now, now - aim, out=np.full_like(now, np.inf), where=below)
                step = way.min(axis=1, keepdims=True)
                w[open_] = np.where(way <= step, 0.0, np.maximum(now + step * (aim - now), 0.0))
                free[open_] &= way > step
    return w


def _solve_batches(g: np.ndarray):
    k = len(g)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = np.stack([batch.column(f"b{t}").to_numpy() for t in range(k)], axis=1)
            w = non_negative_solutions(g, b)
            error = batch.column("squares").to_numpy() - 2 * (w * b).sum(axis=1) + ((w @ g) * w).sum(axis=1)
            features = pa.ListArray.from_arrays(np.arange(0, k * len(w) + 1, k, dtype=np.int32), w.ravel())
            yield pa.record_batch({"user_id": batch.column("user_id"), "features": features,
                                   "squared_error": np.maximum(error, 0.0)})

    return solve


def fold_in_users(model: Model, matrix: DataFrame, users: DataFrame) -> DataFrame:
    """Factors (user_id, features, squared_error) for the ``users`` that ``model`` lacks and
    that have a positive cell of ``matrix`` for a movie of the model."""
    first = model.movies.select(F.size("features")).first()
    k = first[0] if first else 0
    new = users.select("user_id").distinct().join(model.users.select("user_id"), "user_id", "left_anti")
    cells = matrix.join(new, "user_id", "left_semi").join(model.movies, "movie_id")
    sums = [F.sum(F.col("value") * F.col("features")[t]).alias(f"b{t}") for t in range(k)]
    known = cells.groupBy("user_id").agg(F.max("value").alias("most"), F.sum(F.col("value") ** 2).alias("squares"), *sums)
    return known.where("most > 0").drop("most").mapInArrow(
        _solve_batches(gram(model.movies, k)), "user_id bigint, features array<double>, squared_error double")


def with_folded_users(model: Model, folded: DataFrame) -> Model:
    """``model`` with the factors of ``folded`` users beside those it was trained with."""
    return Model(model.run_id, model.users.unionByName(folded.select("user_id", "features")), model.movies)
