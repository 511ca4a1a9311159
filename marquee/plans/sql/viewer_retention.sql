, cohorts AS (
  SELECT date_trunc('month', created_at) AS cohort, COUNT(*) AS cohort_users
  FROM users WHERE created_at IS NOT NULL GROUP BY 1),
months AS (
  SELECT cohort, cohort_users,
         unnest(generate_series(cohort::TIMESTAMP, (SELECT date_trunc('month', MAX(watched_at)) FROM watched_movies)::TIMESTAMP,
                                INTERVAL 1 MONTH)) AS month
  FROM cohorts),
seen AS (
  SELECT date_trunc('month', u.created_at) AS cohort, date_trunc('month', w.watched_at) AS month,
         COUNT(DISTINCT u.user_id) AS viewers
  FROM users u JOIN watched_movies w ON w.user_id = u.user_id GROUP BY 1, 2)
SELECT CAST(m.cohort AS DATE) AS cohort_month, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since,
       m.cohort_users, COALESCE(s.viewers, 0) AS viewers, COALESCE(s.viewers, 0) / m.cohort_users AS retention
FROM months m LEFT JOIN seen s ON s.cohort = m.cohort AND s.month = m.month
