-- The ids of each stratum that audit_sample draws from.
SELECT publisher_id, table_code, value IS NULL AS flagged, list(id ORDER BY id) AS ids
FROM observations
GROUP BY ALL
