import datetime as dt
import json
import tempfile
from decimal import Decimal

from marquee.sources import exports
from marquee.sources.tables import Tables, read_source


def test_user_records_round_trip(spark, data_dir):
    users = Tables(spark, f"{data_dir}/odd").users
    path = f"{tempfile.mkdtemp(prefix='marquee-export-')}/users"
    out = exports.export_records(users, "user", path)
    records = {r.user_id: json.loads(r.record) for r in out.collect()}
    rows = users.collect()
    assert len(records) == len(rows)
    for row in rows:
        rec = records[row.user_id]
        assert set(rec) == set(exports.USER_RECORD)
        assert all(rec[k] == getattr(row, k) for k in exports.USER_RECORD)


def test_movie_records_keep_long_text_and_numbers(spark, data_dir):
    movies = Tables(spark, f"{data_dir}/odd").movies
    path = f"{tempfile.mkdtemp(prefix='marquee-export-')}/movies"
    records = {r.movie_id: json.loads(r.record, parse_float=Decimal)
               for r in exports.export_records(movies, "movie", path).collect()}
    for row in movies.collect():
        rec = records[row.movie_id]
        assert rec["description"] == row.description
        assert rec["imdb_rating"] == row.imdb_rating


def test_read_source_from_json_matches_parquet(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="marquee-json-")
    (Tables(spark, source).users.write
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{folder}/users.json"))
    from_json = read_source(spark, "users", folder, "json").collect()
    from_parquet = read_source(spark, "users", source).collect()
    assert "updated_at" not in read_source(spark, "users", source).columns
    assert sorted(from_json) == sorted(from_parquet)
    assert all(isinstance(r.created_at, dt.datetime) for r in from_json if r.created_at)
