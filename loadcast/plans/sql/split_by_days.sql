-- Cut at the first time plus floor(0.9 x n_days) whole days.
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
b AS (
    SELECT min(ts) AS t0,
           CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT) + 1 AS n_days
    FROM merged
)
SELECT m.meter_id, m.ts, m.load,
       CASE WHEN m.ts < b.t0 + to_days(CAST(floor(b.n_days * 0.9) AS INTEGER)) THEN 'left' ELSE 'right' END AS side
FROM merged m, b
