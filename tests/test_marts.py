from marquee.operators import marts as M
from marquee.plans.layers import Warehouse


def test_one_join_mart_equals_watched_plus_rated_only(spark, data_dir):
    s = Warehouse(spark, f"{data_dir}/odd").staged
    args = (s["stg_watched_movies"], s["stg_ratings"], s["stg_users"], s["stg_movies"])
    one_join = M.mart_user_movie_matrix(*args).collect()
    two_parts = M.watched_interactions(*args).unionByName(M.rated_only_interactions(*args)).collect()
    key = lambda rows: sorted(rows, key=lambda r: (r.user_id, r.movie_id, r.watched))
    assert key(one_join) == key(two_parts)
    rated_only_nulls = [r for r in one_join if r.watched == 0 and r.rating is None]
    watched_nulls = [r for r in one_join if r.watched == 1 and r.interaction_score is None]
    assert rated_only_nulls and all(r.interaction_score is None for r in rated_only_nulls)
    assert not watched_nulls
