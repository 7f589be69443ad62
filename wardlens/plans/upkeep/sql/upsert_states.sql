-- uses: region_dimension
WITH later AS (
    SELECT
        region,
        arg_max(code, (as_of, entry_id)) AS code,
        arg_max(name_en, (as_of, entry_id)) AS name_en,
        arg_max(population, (as_of, entry_id)) AS population
    FROM region_register
    WHERE as_of > DATE '2022-12-31'
    GROUP BY region
)
SELECT
    region,
    coalesce(l.code, s.code) AS code,
    coalesce(l.name_en, s.name_en) AS name_en,
    coalesce(l.population, s.population) AS population,
    if(l.code <> s.code OR l.name_en <> s.name_en OR l.population <> s.population,
        'updated', 'unchanged') AS outcome
FROM states AS s
LEFT JOIN later AS l USING (region)
UNION ALL
SELECT region, code, name_en, population, 'inserted'
FROM region_dimension
ANTI JOIN states USING (region)
