-- Packed day-and-slot codes decoded to wall-clock timestamps; NaN loads become NULL.
SELECT meter_id, code,
       TIMESTAMP '2009-01-01 00:00:00'
         + to_minutes(CAST(((code // 100) - 1) * 1440 + ((code % 100) - 1) * 30 AS BIGINT)) AS ts,
       CASE WHEN isnan(load) THEN NULL ELSE load END AS load,
       source_file
FROM meter_readings
