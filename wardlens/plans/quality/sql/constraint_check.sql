WITH counts AS (
    SELECT 'observations' AS table_name, count(*) AS checked_rows, unnest([
        ('not_null', 'id', count(*) - count(id)),
        ('not_null', 'table_code', count(*) - count(table_code)),
        ('not_null', 'region', count(*) - count(region)),
        ('not_null', 'measure', count(*) - count(measure)),
        ('unique', 'id', count(id) - count(DISTINCT id))
    ]) AS found
    FROM observations
    UNION ALL
    SELECT 'states', count(*), unnest([
        ('not_null', 'region', count(*) - count(region)),
        ('not_null', 'code', count(*) - count(code)),
        ('not_null', 'name_en', count(*) - count(name_en)),
        ('not_null', 'population', count(*) - count(population)),
        ('unique', 'region', count(region) - count(DISTINCT region)),
        ('unique', 'code', count(code) - count(DISTINCT code))
    ])
    FROM states
    UNION ALL
    SELECT 'revisions', count(*), unnest([
        ('not_null', 'table_code', count(*) - count(table_code)),
        ('not_null', 'region', count(*) - count(region)),
        ('not_null', 'measure', count(*) - count(measure)),
        ('unique', 'revision_id', count(revision_id) - count(DISTINCT revision_id))
    ])
    FROM revisions
)
SELECT
    table_name,
    found[1] AS rule,
    found[2] AS column_name,
    checked_rows,
    found[3] AS violations,
    violations = 0 AS passed
FROM counts
