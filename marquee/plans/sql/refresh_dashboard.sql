, genres AS (
  SELECT genre, COUNT(*) AS n FROM mart_movies GROUP BY genre),
titles AS (
  SELECT title, AVG(average_user_rating) AS mean FROM mart_movies GROUP BY title),
states AS (
  SELECT state, COUNT(*) AS n FROM mart_users GROUP BY state),
cells AS (
  SELECT username, title, AVG(interaction_score) AS mean FROM mart_user_movie_matrix GROUP BY username, title),
rated AS (
  SELECT title, SUM(total_ratings) AS n, AVG(average_rating) AS mean, AVG(like_percentage) AS likes
  FROM mart_ratings_aggregated GROUP BY title),
shown AS (
  SELECT row_number() OVER (ORDER BY round(mean, 6) DESC NULLS LAST, username NULLS LAST, title NULLS LAST) AS rank, *
  FROM cells QUALIFY rank <= 100),
listed AS (
  SELECT row_number() OVER (ORDER BY n DESC NULLS LAST, title NULLS LAST) AS rank, * FROM rated QUALIFY rank <= 100),
charts(chart, rank, metric, label, second_label, value) AS (
  SELECT 'movies_by_genre', row_number() OVER (ORDER BY n DESC, genre NULLS LAST) AS rank, 'genre_count', genre, NULL, n
  FROM genres QUALIFY rank <= 50
  UNION ALL
  SELECT 'average_rating_by_movie', row_number() OVER (ORDER BY round(mean, 6) DESC NULLS LAST, title) AS rank,
         'avg_user_rating', title, NULL, mean
  FROM titles QUALIFY rank <= 20
  UNION ALL SELECT 'total_movies_watched', 1, 'sum_total_watches', NULL, NULL, SUM(total_watches) FROM mart_movies
  UNION ALL
  SELECT 'users_by_state', row_number() OVER (ORDER BY n DESC, state NULLS LAST) AS rank, 'user_count', state, NULL, n
  FROM states QUALIFY rank <= 50
  UNION ALL SELECT 'interaction_heatmap', rank, 'avg_interaction', username, title, mean FROM shown
  UNION ALL
  SELECT 'interaction_heatmap', rank, 'scaled', username, title,
         CASE WHEN MAX(mean) OVER () > MIN(mean) OVER ()
              THEN (mean - MIN(mean) OVER ()) / (MAX(mean) OVER () - MIN(mean) OVER ()) END
  FROM shown
  UNION ALL SELECT 'aggregated_ratings_table', rank, 'sum_total_ratings', title, NULL, n FROM listed
  UNION ALL SELECT 'aggregated_ratings_table', rank, 'avg_rating_agg', title, NULL, mean FROM listed
  UNION ALL SELECT 'aggregated_ratings_table', rank, 'avg_like_percentage', title, NULL, likes FROM listed)
SELECT chart, CAST(rank AS INTEGER) AS rank, metric, label, second_label, CAST(value AS DOUBLE) AS value FROM charts
