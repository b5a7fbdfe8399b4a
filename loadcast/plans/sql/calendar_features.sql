-- Weekday (Monday 0), day of year, month, minute of day and slot of each merged row.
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
)
SELECT meter_id, ts, load,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(dayofyear(ts) AS INTEGER) AS day_of_year,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS minute_of_day,
       CAST((hour(ts) * 60 + minute(ts)) // 30 AS INTEGER) AS slot
FROM merged
