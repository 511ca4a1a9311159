SELECT w.user_id,
       CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY w.watched_at DESC NULLS FIRST, w.movie_id) AS INTEGER) AS position,
       w.movie_id, m.title, m.genre, w.watched_at
FROM watched_movies w JOIN movies m ON m.movie_id = w.movie_id
