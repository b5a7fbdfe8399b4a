-- Every half hour from each meter's first to last merged time; NULL where nothing was read.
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
grid AS (
    SELECT g.meter_id, g.ts, m.load
    FROM (
        SELECT meter_id, unnest(generate_series(min(ts), max(ts), INTERVAL 30 MINUTE)) AS ts
        FROM merged GROUP BY meter_id
    ) g
    LEFT JOIN merged m ON m.meter_id = g.meter_id AND m.ts = g.ts
)
SELECT meter_id, ts, load FROM grid
