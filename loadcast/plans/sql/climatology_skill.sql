-- Pinball loss at 0.9 of the per-slot inverse-CDF training quantile on the last tenth of the days.
WITH merged AS (
    SELECT meter_id, ts,
           sum(CAST(round(load * 1000) AS BIGINT)) / 1000.0 AS load,
           count(*) AS n_rows
    FROM (
        SELECT meter_id,
               TIMESTAMP '2009-01-01 00:00:00'
                 + to_minutes(CAST(((code // 100) - 1) * 1440 + ((code % 100) - 1) * 30 AS BIGINT)) AS ts,
               CASE WHEN isnan(load) THEN NULL ELSE load END AS load
        FROM meter_readings
    ) decoded
    GROUP BY meter_id, ts
),
rows AS (SELECT * FROM merged WHERE load IS NOT NULL),
b AS (
    SELECT min(ts) AS t0,
           CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) + 1 AS n_days
    FROM rows
),
sides AS (
    SELECT r.load, CAST((hour(r.ts) * 60 + minute(r.ts)) // 30 AS INTEGER) AS slot,
           r.ts < b.t0 + to_days(CAST(floor(b.n_days * 0.9) AS INTEGER)) AS is_train
    FROM rows r, b
),
q AS (SELECT slot, quantile_disc(load, 0.9) AS q FROM sides WHERE is_train GROUP BY slot)
SELECT 0.9 AS level, count(*) AS n_rows,
       avg(greatest(0.9 * (s.load - q.q), (0.9 - 1) * (s.load - q.q))) AS mean_loss
FROM sides s JOIN q USING (slot)
WHERE NOT s.is_train
