#include _model
SELECT s.user_id,
       CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, s.score
FROM scored s LEFT JOIN matrix m ON m.user_id = s.user_id AND m.movie_id = s.movie_id
WHERE m.value IS NULL OR m.value <= 0
QUALIFY rank <= 5
