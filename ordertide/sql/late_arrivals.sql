SELECT CAST(created_at AS DATE) AS created_date, count(*) AS records,
       count(*) FILTER (WHERE lateness > 24) AS late_1d,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) > CAST(created_at AS DATE)) AS late_after_day,
       max(lateness) AS max_lateness_hours,
       count(*) FILTER (WHERE lateness > 24) / count(*) AS p_late_1d
FROM (SELECT *, (epoch_us(timezone('UTC', received_at)) - epoch_us(created_at)) / 3.6e9 AS lateness FROM valid)
GROUP BY created_date
