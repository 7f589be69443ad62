SELECT
    publisher_id,
    year,
    count(*) AS regions,
    sum(value) AS total,
    sum(s.population)::BIGINT AS population,
    sum(value) * 1e5 / sum(s.population) AS per_100k
FROM (
    SELECT publisher_id, year, region, max(value) AS value
    FROM observations
    WHERE table_code = '23111-09'
      AND dimension_1 = 'Krankenhäuser insgesamt'
      AND measure = 'Aufnahmen im Berichtsjahr'
    GROUP BY ALL
)
JOIN states AS s USING (region)
WHERE year IS NOT NULL AND value IS NOT NULL AND s.population > 0
GROUP BY publisher_id, year
