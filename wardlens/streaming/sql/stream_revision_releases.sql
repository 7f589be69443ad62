WITH pauses AS (
    SELECT
        *,
        epoch_us(issued_at)
            - epoch_us(lag(issued_at) OVER (PARTITION BY publisher_id ORDER BY issued_at)) AS pause
    FROM (SELECT DISTINCT * FROM revisions)
    WHERE issued_at IS NOT NULL
)
SELECT
    publisher_id,
    min(issued_at) AS started_at,
    max(issued_at) AS ended_at,
    count(*) AS revision_count
FROM (
    SELECT
        *,
        count(*) FILTER (pause > 1800e6) OVER (PARTITION BY publisher_id ORDER BY issued_at) AS run
    FROM pauses
)
GROUP BY publisher_id, run
