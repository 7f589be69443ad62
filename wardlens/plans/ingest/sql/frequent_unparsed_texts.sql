-- uses: parsed_rows
SELECT value_text AS cell_text, count(*) AS estimated_count
FROM parsed_rows
WHERE value_flag = 'unparsed'
GROUP BY value_text
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
