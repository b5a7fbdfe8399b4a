-- Meters below the largest row count, and meter-days without 48 rows.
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
days AS (SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS n_rows FROM merged GROUP BY ALL),
meters AS (SELECT meter_id, sum(n_rows) AS n_rows FROM days GROUP BY meter_id)
SELECT 'meter' AS kind, meter_id, CAST(NULL AS DATE) AS day, CAST(n_rows AS BIGINT) AS n_rows
FROM meters WHERE n_rows < (SELECT max(n_rows) FROM meters)
UNION ALL
SELECT 'day' AS kind, meter_id, day, n_rows FROM days WHERE n_rows <> 48
