-- uses: pivot_measures
SELECT
    publisher_id, year, dimension_1,
    count(*) AS regions,
    sum(p.beds) AS beds,
    sum(p.fte_nursing) AS fte_nursing,
    sum(p.beds) / sum(sum(p.beds)) OVER (PARTITION BY publisher_id, year) AS bed_share,
    sum(p.beds) / sum(p.fte_nursing) AS beds_per_nursing_fte
FROM pivot_measures AS p
JOIN states USING (region)
WHERE year IS NOT NULL
  AND dimension_1 <> 'Krankenhäuser insgesamt'
  AND p.beds > 0
  AND p.fte_nursing > 0
GROUP BY publisher_id, year, dimension_1
