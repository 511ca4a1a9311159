from marquee.plans import model


def test_the_preview_reads_only_the_cells_of_its_users(spark, tmp_path, monkeypatch):
    mart = spark.range(40).selectExpr("id % 8 AS user_id", "id % 7 AS movie_id", "1.0D + id % 5 AS interaction_score")
    seen, offline = [], model.R.recommend_offline
    monkeypatch.setattr(model.R, "recommend_offline",
                        lambda fitted, v, **rest: seen.append((fitted, v)) or offline(fitted, v, **rest))
    model.train_on(spark, mart, str(tmp_path), max_iter=1)
    [(fitted, cells)] = seen
    assert {r.user_id for r in cells.collect()} == {r.user_id for r in fitted.users.collect()} == {0, 1, 2}
    [preview] = [spark.read.json(str(p)) for p in tmp_path.glob("artifacts/*/preview")]
    assert {r.user_id for r in preview.collect()} <= {0, 1, 2}
