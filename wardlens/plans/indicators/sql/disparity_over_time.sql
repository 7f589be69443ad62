-- uses: yearly_beds
WITH rates AS (
    SELECT publisher_id, year, beds, population::DOUBLE AS people, beds * 1e5 / population AS rate
    FROM yearly_beds
    JOIN states USING (region)
    WHERE beds > 0 AND population > 0
),
pairs AS (
    SELECT publisher_id, year, sum(a.people * b.people * abs(a.rate - b.rate)) AS differences
    FROM rates AS a
    JOIN rates AS b USING (publisher_id, year)
    GROUP BY ALL
)
SELECT
    publisher_id,
    year,
    count(*) AS regions,
    avg(rate) AS mean_rate,
    sum(beds) * 1e5 / sum(people) AS weighted_rate,
    max(rate) / min(rate) AS disparity_ratio,
    max(differences) / (2 * sum(people) * sum(people) * weighted_rate) AS gini
FROM rates
JOIN pairs USING (publisher_id, year)
GROUP BY publisher_id, year
HAVING count(*) >= 2
