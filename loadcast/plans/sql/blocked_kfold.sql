-- Twenty contiguous day folds; the first n_days mod 20 folds hold one day more.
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
),
p AS (
    SELECT m.*, CAST(floor((epoch(m.ts) - epoch(b.t0)) / 86400) AS BIGINT) AS d,
           b.n_days // 20 AS q, b.n_days % 20 AS r
    FROM merged m, b
)
SELECT meter_id, ts, load,
       CAST(CASE WHEN d < r * (q + 1) THEN d // (q + 1) ELSE r + (d - r * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM p
