SELECT
    publisher_id,
    table_code,
    count(*) AS all_rows,
    count(value) AS numeric_rows,
    count(*) - count(value) AS flagged_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'nil') AS nil_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'unknown') AS unknown_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'not_available') AS not_available_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'not_applicable') AS not_applicable_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'not_publishable') AS not_publishable_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'missing') AS missing_rows,
    count(*) FILTER (value IS NULL AND value_flag = 'unparsed') AS unparsed_rows
FROM observations
GROUP BY ALL
