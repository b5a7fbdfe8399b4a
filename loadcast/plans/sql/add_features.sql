-- Merged panel with holiday flag and weekday; no temperature.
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
featured AS (
    SELECT meter_id, ts, load,
           CASE WHEN CAST(ts AS DATE) IN (SELECT holiday_date FROM public_holidays) THEN 1 ELSE 0 END AS is_holiday,
           CAST(isodow(ts) - 1 AS INTEGER) AS weekday
    FROM merged
)
SELECT meter_id, ts, load, is_holiday, weekday, CAST(NULL AS DOUBLE) AS temp_c FROM featured
