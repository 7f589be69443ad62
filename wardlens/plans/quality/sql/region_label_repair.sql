WITH labels AS (
    SELECT region, true AS listed, 0 AS observation_rows FROM states
    UNION ALL
    SELECT region, false, count(*)
    FROM observations
    ANTI JOIN states USING (region)
    WHERE region <> 'Deutschland'
    GROUP BY region
),
folded AS (
    SELECT *, trim(regexp_replace(
        lower(nfc_normalize(region))
            .replace('ä', 'ae').replace('ö', 'oe').replace('ü', 'ue').replace('ß', 'ss'),
        ' [0-9]+\)$', ''
    ), ' ') AS spelling
    FROM labels
)
SELECT
    u.region,
    u.observation_rows,
    count(k.region) AS candidates,
    if(candidates = 1, min(k.region), NULL) AS matched_region
FROM folded AS u
LEFT JOIN (FROM folded WHERE listed) AS k USING (spelling)
WHERE NOT u.listed
GROUP BY u.region, u.observation_rows
