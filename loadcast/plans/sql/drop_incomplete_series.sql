-- Residential reads of the meters whose raw row count reaches the largest count.
WITH kept AS (
    SELECT * FROM meter_readings
    WHERE meter_id IN (SELECT meter_id FROM meter_groups WHERE category = 1)
),
counts AS (SELECT meter_id, count(*) AS n FROM kept GROUP BY meter_id)
SELECT meter_id, code, load, source_file
FROM kept
WHERE meter_id IN (SELECT meter_id FROM counts WHERE n >= (SELECT max(n) FROM counts))
