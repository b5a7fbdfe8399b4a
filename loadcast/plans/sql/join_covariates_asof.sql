-- Latest non-null temperature at or before each merged row (the larger of two at one time).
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
weather AS (
    SELECT ts, max(temp_c) AS temp_c FROM weather_hourly WHERE temp_c IS NOT NULL GROUP BY ts
)
SELECT m.meter_id, m.ts, m.load, w.temp_c
FROM merged m ASOF LEFT JOIN weather w ON m.ts >= w.ts
