SELECT
    region,
    arg_max(code, recency) AS code,
    arg_max(name_en, recency) AS name_en,
    arg_max(population, recency) AS population,
    arg_max_null(as_of, recency) FILTER (population IS NOT NULL) AS population_as_of
FROM (
    SELECT *, row_number() OVER (ORDER BY as_of NULLS FIRST, entry_id) AS recency
    FROM region_register
) AS r
WHERE region IS NOT NULL
GROUP BY region
HAVING count(r.code) > 0 AND count(r.name_en) > 0 AND count(r.population) > 0
