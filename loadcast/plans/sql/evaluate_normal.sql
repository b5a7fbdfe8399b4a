-- Normal forecasts at the merged observations: loc, sd = 0.001 + softplus(0.05 p1), CDF and log density.
-- The CDF uses the same rational approximation as the library (Hart 5666 in West's form).
WITH merged AS (
    SELECT meter_id, ts, sum(CAST(round(load * 1000) AS BIGINT)) / 1000.0 AS load
    FROM (
        SELECT meter_id,
               TIMESTAMP '2009-01-01 00:00:00'
                 + to_minutes(CAST(((code // 100) - 1) * 1440 + ((code % 100) - 1) * 30 AS BIGINT)) AS ts,
               CASE WHEN isnan(load) THEN NULL ELSE load END AS load
        FROM meter_readings
    ) d
    GROUP BY meter_id, ts
),
rows AS (
    SELECT DISTINCT f.model, f.meter_id, f.origin_ts, f.step, f.ts, f.params
    FROM forecasts f JOIN model_specs s ON s.model = f.model AND s.family = 'normal'
    WHERE NOT list_bool_or(list_transform(f.params, lambda x: x IS NULL OR isnan(x)))
),
z AS (
    SELECT r.model, r.meter_id, r.origin_ts, r.step, m.load AS y, r.params[1] AS loc,
           0.001 + (greatest(0.05 * r.params[2], 0) + ln(1 + exp(-abs(0.05 * r.params[2])))) AS sd
    FROM rows r JOIN merged m ON m.meter_id = r.meter_id AND m.ts = r.ts
    WHERE m.load IS NOT NULL
),
zz AS (SELECT *, (y - loc) / sd AS zv, abs((y - loc) / sd) AS a FROM z),
c AS (
    SELECT *,
        CASE WHEN a > 37 THEN 0.0
             WHEN a < 7.07106781186547 THEN
                 exp(-a * a / 2) *
                 ((((((3.52624965998911e-02 * a + 0.700383064443688) * a + 6.37396220353165) * a + 33.912866078383) * a
                   + 112.079291497871) * a + 221.213596169931) * a + 220.206867912376)
                 / (((((((8.83883476483184e-02 * a + 1.75566716318264) * a + 16.064177579207) * a + 86.7807322029461) * a
                   + 296.564248779674) * a + 637.333633378831) * a + 793.826512519948) * a + 440.413735824752)
             ELSE exp(-a * a / 2) / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / 2.506628274631
        END AS lower_tail
    FROM zz
)
SELECT model, meter_id, origin_ts, step, y, loc, sd,
       CASE WHEN zv > 0 THEN 1 - lower_tail ELSE lower_tail END AS cdf,
       -zv * zv / 2 - 0.5 * ln(2 * pi()) - ln(sd) AS log_pdf
FROM c
