-- Filled panel rows with a missing or negative load.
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
),
pos AS (
    SELECT meter_id, ts, load, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS p
    FROM grid
),
scan AS (
    SELECT *,
        last_value(CASE WHEN load IS NOT NULL THEN p END IGNORE NULLS)
            OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
        last_value(load IGNORE NULLS)
            OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
        first_value(CASE WHEN load IS NOT NULL THEN p END IGNORE NULLS)
            OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
        first_value(load IGNORE NULLS)
            OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
    FROM pos
),
filled AS (
    SELECT meter_id, ts,
        CASE WHEN load IS NOT NULL THEN load
             WHEN i0 IS NULL OR p - i0 > 2 THEN NULL
             WHEN i1 IS NULL THEN v0
             ELSE v0 + (v1 - v0) * (p - i0) / (i1 - i0) END AS load
    FROM scan
)
SELECT meter_id, ts, 'null_load' AS rule FROM filled WHERE load IS NULL OR isnan(load)
UNION ALL
SELECT meter_id, ts, 'negative_load' AS rule FROM filled WHERE load < 0
