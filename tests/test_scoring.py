import numpy as np

from marquee.operators.dot_search import Items
from marquee.operators.recommend import recommend_model
from marquee.operators.runs import Model
from marquee.operators.scoring import scoring_blocks, top_n_scores


def _brute(w, h, uids, mids, excluded, n):
    out = {}
    for i, u in enumerate(uids):
        scores = []
        for j, m in enumerate(mids):
            if (u, m) in excluded:
                continue
            s = 0.0
            for t in range(w.shape[1]):
                s += w[i, t] * h[j, t]
            scores.append((-s, m, s))
        scores.sort()
        out[u] = [(m, s) for _, m, s in scores[:n]]
    return out


def test_top_n_scores_matches_brute_force_across_tiles(spark):
    rnd = np.random.default_rng(11)
    uids, mids = list(range(1, 30)), list(range(500, 537))
    w = rnd.random((len(uids), 3)).round(1)
    h = rnd.random((len(mids), 3)).round(1)
    w[0] = 0.0  # a user whose scores all tie at zero
    h[5] = h[6]  # two movies with equal scores for everyone
    excluded = {(uids[i], mids[j]) for i in range(len(uids)) for j in range(len(mids)) if rnd.random() < 0.2}
    excluded |= {(uids[1], m) for m in mids[:-2]}  # a user who has seen almost everything
    users = spark.createDataFrame([(u, w[i].tolist()) for i, u in enumerate(uids)], "user_id long, features array<double>")
    movies = spark.createDataFrame([(m, h[j].tolist()) for j, m in enumerate(mids)], "movie_id long, features array<double>")
    exclude = spark.createDataFrame(sorted(excluded) + sorted(excluded)[:5], "user_id long, movie_id long")
    want = _brute(w, h, uids, mids, excluded, 5)
    for tile, group in [(1000, 1000), (4, 3), (7, 50)]:
        got = {}
        rows = top_n_scores(users, movies, 5, exclude, movies_per_tile=tile, users_per_group=group).collect()
        for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
            got.setdefault(r.user_id, []).append((r.movie_id, r.score))
        assert {u: [m for m, _ in v] for u, v in got.items()} == {u: [m for m, _ in v] for u, v in want.items() if v}
        for u, v in got.items():
            assert [s for _, s in v] == [s for _, s in want[u]]


def test_rows_are_copied_once_per_block_of_the_other_side(spark):
    factors = "array(1.0D, 2.0D) AS features"
    users = spark.range(50).selectExpr("id AS user_id", factors)
    movies = spark.range(30).selectExpr("id AS movie_id", factors)
    blocks = scoring_blocks(users, movies, None, tiles=3, groups=4)
    assert {r.is_user: r["count"] for r in blocks.groupBy("is_user").count().collect()} == {True: 150, False: 120}


def test_only_chosen_users_are_scored(spark):
    factors = "array(1.0D, id / 10D) AS features"
    model = Model("made up", spark.range(1, 9).selectExpr("id AS user_id", factors),
                  spark.range(1, 13).selectExpr("id AS movie_id", factors))
    movies = spark.range(1, 13).selectExpr("id AS movie_id", "'a title' AS title")
    watched = spark.createDataFrame([(2, 12), (3, 11)], "user_id long, movie_id long")
    every = recommend_model(model, watched, movies).where("user_id IN (2, 5)").collect()
    some = recommend_model(model, watched, movies, users=spark.createDataFrame([(2,), (5,), (99,)], "user_id long"))
    assert len(every) == 10 and sorted(some.collect()) == sorted(every)


def test_an_empty_side_gives_no_rows(spark):
    none = spark.createDataFrame([], "user_id long, features array<double>")
    some = spark.range(3).selectExpr("id AS movie_id", "array(1.0D) AS features")
    assert top_n_scores(none, some).count() == 0
    assert top_n_scores(some.withColumnRenamed("movie_id", "user_id"),
                        none.withColumnRenamed("user_id", "movie_id")).count() == 0


def test_best_products_are_found_without_computing_most():
    class Cells(list):
        looked = 0

        def __getitem__(self, i):
            self.looked += 1
            return super().__getitem__(i)

    rng = np.random.default_rng(5)
    h, w = rng.exponential(size=(40_000, 4)), rng.exponential(size=(60, 4))
    h[::7], w[::9] = 0.0, 0.0  # zeros draw level everywhere
    h[5_000:5_200] = h[1]  # one movie many times
    hidden = np.repeat(np.arange(60), 20), rng.integers(0, 40_000, 1_200)
    scores = np.zeros((60, 40_000))
    for t in range(4):
        scores += w[:, t:t + 1] * h[:, t]
    scores[hidden] = -np.inf
    items = Items(h)
    items.cells = Cells(items.cells)
    for i in range(60):
        row, movie, score = items.best(w[i:i + 1], 5, (np.zeros(20, int), hidden[1][i * 20:i * 20 + 20]))
        best = np.argsort(-scores[i], kind="stable")[:5]
        assert movie.tolist() == best.tolist() and score.tolist() == scores[i, best].tolist()
    assert items.cells.looked < 0.2 * 60 * len(items.cells)
    rows, movies, _ = items.best(w, 5, hidden)
    assert np.array_equal(movies.reshape(60, 5), np.argsort(-scores, axis=1, kind="stable")[:, :5])


def test_short_movies_are_passed_over_by_their_length():
    rng = np.random.default_rng(9)
    h, w = rng.exponential(size=(20_000, 10)), rng.exponential(size=(300, 10))
    h *= rng.lognormal(sigma=0.7, size=(20_000, 1))
    w[::50] = 0.0
    w[1::50] *= -1
    nothing = np.zeros(0, int), np.zeros(0, int)
    scores = np.zeros((300, 20_000))
    for t in range(10):
        scores += w[:, t:t + 1] * h[:, t]
    items = Items(h)
    _, movies, _ = items.best(w, 5, nothing)
    assert np.array_equal(movies.reshape(300, 5), np.argsort(-scores, axis=1, kind="stable")[:, :5])

    class Cells(list):
        looked = 0

        def __getitem__(self, i):
            self.looked += 1
            return super().__getitem__(i)

    items.cells = Cells(items.cells)
    some = w[2:50]
    for i in range(len(some)):
        items.best(some[i:i + 1], 5, nothing)
    assert items.cells.looked < 0.03 * len(some) * len(items.cells)


def test_excluded_movies_are_not_joined_to_the_model(spark):
    users = spark.range(3).selectExpr("id AS user_id", "array(1.0D, 2.0D) AS features")
    movies = spark.range(10, 20).selectExpr("id AS movie_id", "array(id / 10D, 1.0D) AS features")
    exclude = spark.createDataFrame([(0, 19), (0, 5), (0, 99), (1, 18), (7, 17)], "user_id long, movie_id int")
    plan = scoring_blocks(users, movies, exclude, tiles=3, groups=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    for per_tile in (4, 100):
        best = top_n_scores(users, movies, 2, exclude, movies_per_tile=per_tile).orderBy("user_id", "rank").collect()
        assert [r.movie_id for r in best] == [18, 17, 19, 17, 19, 18]
