-- uses: cell_values
SELECT
    publisher_id, table_code, region, dimension_2, measure, year,
    max(value) FILTER (dimension_1 = 'Krankenhäuser insgesamt') AS total_value,
    sum(value) FILTER (dimension_1 <> 'Krankenhäuser insgesamt') AS owner_sum,
    count(*) - 1 AS owners,
    count(*) FILTER (dimension_1 <> 'Krankenhäuser insgesamt' AND value IS NULL) AS null_owners,
    CASE
        WHEN total_value IS NULL OR null_owners > 0 THEN 'incomplete'
        WHEN abs(owner_sum - total_value) <= abs(total_value) / 1e6 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM cell_values
WHERE unit = 'Anzahl' AND dimension_1 IS NOT NULL
GROUP BY publisher_id, table_code, region, dimension_2, measure, year
HAVING bool_or(dimension_1 = 'Krankenhäuser insgesamt') AND count(*) > 1
