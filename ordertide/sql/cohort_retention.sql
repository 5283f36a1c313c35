, ordered AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS month FROM latest),
cohort AS (SELECT user_id, min(month) AS cohort FROM ordered GROUP BY user_id),
grid AS (
    SELECT cohort, count(*) AS cohort_users, unnest(generate_series(cohort, (SELECT max(month) FROM ordered), INTERVAL 1 MONTH)) AS month
    FROM cohort GROUP BY cohort
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, date_diff('month', g.cohort, g.month)::int AS months_since,
       any_value(cohort_users) AS cohort_users, count(o.user_id) AS active_users, count(o.user_id) / any_value(cohort_users) AS retention
FROM grid g LEFT JOIN (SELECT cohort, month, user_id FROM cohort JOIN ordered USING (user_id)) o ON o.cohort = g.cohort AND o.month = g.month
GROUP BY g.cohort, g.month
