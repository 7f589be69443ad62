-- What stream_workbook_ingest returns, given the decoded workbooks as the observations.
SELECT
    workbook_id, table_code, publisher_id,
    count(*) AS stored_rows,
    count(value) AS numeric_rows,
    max(value) AS max_value
FROM observations
GROUP BY ALL
