#include _model
SELECT r.user_id, r.movie_id, list_dot_product(uf.w, mf.h) AS score
FROM ratings r JOIN uf ON uf.user_id = r.user_id JOIN mf ON mf.movie_id = r.movie_id
