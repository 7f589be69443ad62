-- uses: pooled_values
WITH RECURSIVE counted AS (
    SELECT publisher_id, old_region, new_region, effective_on,
        arg_max(population_share, succession_id) AS share
    FROM region_successions
    WHERE COLUMNS(*) IS NOT NULL AND population_share > 0
    GROUP BY ALL
), moves AS (
    SELECT * REPLACE (
        share / sum(share) OVER (PARTITION BY publisher_id, old_region, effective_on) AS share
    )
    FROM counted
), parts AS (
    SELECT *, region AS origin, (
        SELECT min(effective_on) FROM moves AS m
        WHERE m.publisher_id = p.publisher_id AND old_region = region AND year(effective_on) > year
    ) AS due_on
    FROM pooled_values AS p
    WHERE unit = 'Anzahl'
    UNION ALL
    SELECT p.* REPLACE (m.new_region AS region, value * m.share AS value, (
        SELECT min(n.effective_on) FROM moves AS n
        WHERE n.publisher_id = p.publisher_id AND n.old_region = m.new_region
          AND n.effective_on > p.due_on
    ) AS due_on)
    FROM parts AS p
    JOIN moves AS m
        ON m.publisher_id = p.publisher_id AND old_region = region AND effective_on = due_on
)
SELECT publisher_id, table_code, region, dimension_1, dimension_2, measure, year,
    if(count(value) = count(*), sum(value), NULL) AS value,
    count(DISTINCT origin) AS sources,
    count(DISTINCT origin) FILTER (value IS NULL) AS null_sources
FROM parts
WHERE due_on IS NULL
GROUP BY ALL
