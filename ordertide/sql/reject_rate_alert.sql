SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS records,
       count(reject_reason) AS rejected,
       count(reject_reason) / count(*) AS reject_rate,
       count(reject_reason) / count(*) > 0.10 AS alert
FROM parsed GROUP BY received_date
