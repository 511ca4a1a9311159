"""Rejections per batch, and analysts' own SQL over the marts."""

from collections import Counter

from marquee.plans import batches, reports
from marquee.plans import sql as reference_sql
from marquee.sources.tables import Tables
from tests import brute
from tests.compare import assert_same, duck


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_rejections_equal_one_request_at_a_time(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    known = [{r[0] for r in t[name].select(key).collect()} for name, key in (("users", "user_id"), ("movies", "movie_id"))]
    reasons = {
        "user_signups": [reason for reason, _ in brute.insert_users(rows(t.users), rows(t.user_signups)).values()],
        "watch_events": brute.mark_watched(rows(t.watched_movies), rows(t.watch_events), *known)[1].values(),
        "rating_events": brute.upsert_ratings(rows(t.ratings), rows(t.rating_events), *known)[1].values()}
    expected = Counter((batch, reason) for batch, found in reasons.items() for reason in found if reason)
    found = {(r.batch, r.reason): r.requests for r in batches.batch_rejections(spark, f"{data_dir}/odd").collect()}
    assert found == expected and len(found) > 5


def test_analysts_sql_sees_the_marts(spark, data_dir):
    source = f"{data_dir}/odd"
    layers = reference_sql.statement("mart_movies").rsplit("SELECT", 1)[0]
    expected = duck(source, layers + reports.GENRE_ENGAGEMENT_SQL)
    assert_same(reports.ad_hoc_mart_sql(spark, source), expected)
