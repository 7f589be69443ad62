SELECT
    publisher_id,
    make_timestamp(epoch_us(issued_at))::DATE AS issued_day,
    count(*) AS revision_count,
    count(*) FILTER (action = 'withdraw') AS withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400e6) AS late_count,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM revisions)
WHERE issued_at IS NOT NULL
GROUP BY ALL
