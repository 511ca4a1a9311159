import tempfile

import numpy as np
from pyspark.sql import functions as F

from marquee.operators import merges
from marquee.operators import factorization as NF
from marquee.plans import batches, model
from marquee.plans.layers import Warehouse
from marquee.sources import schemas
from marquee.sources.tables import Tables


def test_apply_daily_batches_equals_the_merges_in_order(spark, data_dir):
    source = f"{data_dir}/odd"
    t = Tables(spark, source)
    got = {r.table_name: (r.row_count, r.rejected) for r in batches.apply_daily_batches(spark, source).collect()}
    signups = merges.insert_users(t.users, t.user_signups)
    users = spark.createDataFrame(signups.table.collect(), schemas.USERS)
    watches = merges.mark_watched(t.watched_movies, t.watch_events, users, t.movies)
    rates = merges.upsert_ratings(t.ratings, t.rating_events, users, t.movies)
    rejected = lambda r: r.rejected.select("seq").distinct().count()
    assert got["users"] == (users.count(), rejected(signups))
    assert got["watched_movies"] == (watches.table.count(), rejected(watches))
    assert got["ratings"] == (rates.table.count(), rejected(rates))
    house = Warehouse(spark, source, sources={"users": users, "movies": t.movies,
                                              "watched_movies": watches.table, "ratings": rates.table})
    for name, mart in house.marts.items():
        assert got[name] == (mart.count(), None)


def test_training_writes_factors_and_appends_one_run(spark):
    rnd = np.random.default_rng(1)
    # made-up interaction rows for a small catalogue
    rows = [(u, m, float(rnd.choice([0.0, 2.1, 3.1, 3.8])))
            for u in range(1, 13) for m in range(100, 109) if rnd.random() < 0.5]
    mart = spark.createDataFrame(rows, "user_id long, movie_id long, interaction_score double")
    root = tempfile.mkdtemp(prefix="marquee-train-")
    run = model.train_on(spark, mart, root, max_iter=10).first()
    users = {r[0] for r in rows}
    movies = {r[1] for r in rows}
    assert run.status == "FINISHED" and run.n_components == min(10, min(len(users), len(movies)) - 1)
    assert (run.num_users, run.num_movies) == (len(users), len(movies))
    assert run.matrix_shape == f"{len(users)}x{len(movies)}"
    zero_rmse = np.sqrt(sum(v * v for _, _, v in rows) / (len(users) * len(movies)))
    assert run.rmse < zero_rmse
    uf = spark.read.parquet(f"{root}/user_factors").where(F.col("run_id") == run.run_id).collect()
    mf = spark.read.parquet(f"{root}/movie_factors").where(F.col("run_id") == run.run_id).collect()
    assert {r.user_id for r in uf} == users and {r.movie_id for r in mf} == movies
    assert all(len(r.features) == run.n_components and min(r.features) >= 0 for r in uf + mf)
    logged = spark.read.parquet(f"{root}/model_runs").collect()
    assert len(logged) == 1 and logged[0].run_id == run.run_id
    assert set(logged[0].params) == {"n_components", "init", "max_iter", "algorithm", "matrix_shape",
                                     "num_users", "num_movies"}
    assert set(logged[0].metrics) == {"rmse", "mae", "sparsity", "reconstruction_error"}
    preview = spark.read.json(f"{root}/artifacts/run_id={run.run_id}/preview")
    assert {r.user_id for r in preview.collect()} == set(sorted(users)[:3])
