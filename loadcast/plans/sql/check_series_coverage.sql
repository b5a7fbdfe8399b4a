-- Meters with rows in only one split of the month split.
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
bounds AS (
    SELECT CAST(min(ts) AS DATE) AS s, CAST(max(ts) AS DATE) AS e FROM merged
),
cut AS (
    SELECT CAST(date_trunc('month', e) + to_months(CAST(
               CASE WHEN day(e) = 1 THEN -k ELSE 1 - k END AS INTEGER)) AS TIMESTAMP) AS cut
    FROM (
        SELECT e, CAST(round_even(((year(e) - year(s)) * 12 + month(e) - month(s) + 1) * CAST(0.15 AS DOUBLE), 0) AS INTEGER) AS k
        FROM bounds
    ) b
),
labelled AS (
    SELECT m.meter_id, m.ts, m.load, CASE WHEN m.ts >= c.cut THEN 'test' ELSE 'train' END AS split
    FROM merged m, cut c
)
SELECT meter_id, min(split) AS only_in FROM labelled GROUP BY meter_id HAVING min(split) = max(split)
