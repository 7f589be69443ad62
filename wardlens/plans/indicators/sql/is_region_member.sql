SELECT
    publisher_id,
    region,
    region IN (SELECT region FROM states) AS is_state,
    region = 'Deutschland' AS is_national,
    count(*) AS observation_rows
FROM observations
GROUP BY publisher_id, region
