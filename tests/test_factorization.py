import os
import urllib.parse

import numpy as np
import pytest

from marquee.operators import factorization as NF
from marquee.sources.snapshots import ensure_checkpoint_dir, materialize_at


def _matrix(spark, n_users=24, n_movies=15, density=0.3, seed=3):
    rnd = np.random.default_rng(seed)
    rows = []
    for u in range(n_users):
        for m in range(n_movies):
            if rnd.random() < density:
                # made-up scores on the interaction scale, some stored zeros among them
                rows.append((u + 100, m + 1000, float(rnd.choice([0.0, 0.7, 2.1, 3.1, 3.8]))))
    return spark.createDataFrame(rows, "user_id long, movie_id long, value double"), rows


def _dense(rows, users, movies):
    ui = {u: i for i, u in enumerate(sorted(users))}
    mi = {m: j for j, m in enumerate(sorted(movies))}
    d = np.zeros((len(ui), len(mi)))
    for u, m, v in rows:
        d[ui[u], mi[m]] = v
    return d, ui, mi


def _factors(df, key):
    pdf = df.toPandas().sort_values(key)
    return pdf[key].to_numpy(), np.stack(pdf["features"].to_numpy())


def test_choose_rank():
    assert NF.choose_rank(8, 20) == 7
    assert NF.choose_rank(1000, 200) == 10
    with pytest.raises(NF.RankError, match="1x5"):
        NF.choose_rank(1, 5)


def test_matrix_stats_counts_stored_zeros_as_zero(spark):
    v, rows = _matrix(spark)
    s = NF.matrix_stats(v).first()
    users, movies = {r[0] for r in rows}, {r[1] for r in rows}
    nonzero = sum(1 for r in rows if r[2] != 0)
    assert (s.num_users, s.num_movies, s.nonzero) == (len(users), len(movies), nonzero)
    assert s.sparsity == pytest.approx(1 - nonzero / (len(users) * len(movies)))


def test_fit_invariants(spark):
    v, rows = _matrix(spark)
    fit = NF.nmf_fit(v, 4, max_iter=8)
    uids, w = _factors(fit.users, "user_id")
    mids, h = _factors(fit.movies, "movie_id")
    assert (w >= 0).all() and (h >= 0).all() and w.shape[1] == 4
    assert all(b <= a * (1 + 1e-12) for a, b in zip(fit.losses, fit.losses[1:]))
    d, ui, mi = _dense(rows, uids, mids)
    p = w @ h.T
    assert fit.losses[-1] == pytest.approx(((d - p) ** 2).sum(), rel=1e-9)
    assert fit.losses[-1] < (d ** 2).sum()
    m = NF.reconstruction_metrics(v, fit.users, fit.movies).first()
    assert m.cells == d.size
    assert m.rmse == pytest.approx(np.sqrt(((d - p) ** 2).mean()), rel=1e-9)
    assert m.mae == pytest.approx(np.abs(d - p).mean(), rel=1e-9)
    assert m.reconstruction_error == pytest.approx(np.sqrt(((d - p) ** 2).sum()), rel=1e-9)


def test_fit_does_not_depend_on_partitioning(spark):
    v, _ = _matrix(spark, seed=5)
    a = NF.nmf_fit(v.repartition(1), 3, max_iter=4)
    b = NF.nmf_fit(v.repartition(6), 3, max_iter=4)
    assert a.losses == pytest.approx(b.losses, rel=1e-9)
    _, wa = _factors(a.users, "user_id")
    _, wb = _factors(b.users, "user_id")
    assert np.allclose(wa, wb, rtol=1e-7, atol=1e-10)


def test_empty_matrix_has_no_rank(spark):
    empty = spark.createDataFrame([], "user_id long, movie_id long, value double")
    s = NF.matrix_stats(empty).first()
    assert (s.num_users, s.num_movies, s.cells) == (0, 0, 0) and s.sparsity is None
    with pytest.raises(NF.RankError):
        NF.choose_rank(s.num_users, s.num_movies)


def test_half_steps_aggregate_by_hashing(spark):
    v, _ = _matrix(spark)
    v.createOrReplaceTempView("cells_of_test")
    for key, name in (("user_id", "users_of_test"), ("movie_id", "movies_of_test")):
        NF.random_start(v.select(key).distinct(), key, name, 3, 1.0, 1).createOrReplaceTempView(name)
    step = spark.sql(NF._half_step_sql("cells_of_test", "users_of_test", "movies_of_test", "user_id", "movie_id", 3, True))
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_half_steps_leave_cells_in_place(spark):
    v, _ = _matrix(spark)
    users, movies = (NF.random_start(v.select(key).distinct(), key, key, 3, 1.0, 1) for key in ("user_id", "movie_id"))
    for name, table in (("cells", materialize_at(v, "user_id", 4)[0]), ("movies", materialize_at(movies)[0]),
                        ("users", materialize_at(users, "user_id", 4)[0])):
        table.createOrReplaceTempView(f"{name}_in_place")
    tables = {"user_id": "users_in_place", "movie_id": "movies_in_place"}
    # What is shuffled for the movies: the sums of each bucket, and their own factors.
    for mine, other, broadcast, shuffles in (("user_id", "movie_id", True, 0), ("movie_id", "user_id", False, 2)):
        step = spark.sql(NF._half_step_sql("cells_in_place", tables[mine], tables[other], mine, other, 3, broadcast))
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles


def test_a_matrix_with_more_movies_than_users_fits_alike(spark):
    v, rows = _matrix(spark, n_users=9, n_movies=30)
    fit = NF.nmf_fit(v, 3, max_iter=4)
    (uids, w), (mids, h) = _factors(fit.users, "user_id"), _factors(fit.movies, "movie_id")
    assert fit.losses[-1] == pytest.approx(((_dense(rows, uids, mids)[0] - w @ h.T) ** 2).sum(), rel=1e-9)


def test_fit_leaves_only_its_last_factor_tables(spark):
    before = _stored_tables(spark)
    v, _ = _matrix(spark)
    fit = NF.nmf_fit(v, 3, max_iter=3)
    assert len(_stored_tables(spark) - before) == 2
    assert fit.users.count() == v.select("user_id").distinct().count()


def _stored_tables(spark):
    folder = urllib.parse.urlparse(ensure_checkpoint_dir(spark)).path + "/marquee-tables"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()
