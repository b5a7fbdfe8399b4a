-- Count, mean, sample sd, extremes, linear quartiles and distinct count per split and column.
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
stored AS (
    SELECT f.ts, f.meter_id, round(f.load, 3) AS load, f.is_holiday, f.weekday,
           CASE WHEN f.ts >= c.cut THEN 'test' ELSE 'train' END AS split
    FROM featured f, cut c
),
long AS (
    SELECT split, name, value FROM (
        SELECT split, CAST(meter_id AS DOUBLE) AS meter_id, load, CAST(is_holiday AS DOUBLE) AS is_holiday,
               CAST(weekday AS DOUBLE) AS weekday
        FROM stored
    ) UNPIVOT (value FOR name IN (meter_id, load, is_holiday, weekday))
)
SELECT split, name, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max, count(DISTINCT value) AS n_distinct
FROM long WHERE value IS NOT NULL GROUP BY split, name
