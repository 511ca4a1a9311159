SELECT r.user_id,
       CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.rated_at DESC NULLS FIRST, r.movie_id) AS INTEGER) AS position,
       r.movie_id, CAST(r.rating AS DOUBLE) AS rating, r.liked, r.rated_at, m.title, m.genre
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
