-- Reads of residential (category 1) meters, repeats kept.
SELECT meter_id, code, load, source_file
FROM meter_readings
WHERE meter_id IN (SELECT meter_id FROM meter_groups WHERE category = 1)
