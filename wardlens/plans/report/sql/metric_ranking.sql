-- uses: metric_values
SELECT
    publisher_id, metric, region, name_en, value,
    row_number() OVER (PARTITION BY publisher_id, metric ORDER BY value DESC, code, region) AS place
FROM metric_values
WHERE value IS NOT NULL
