-- uses: pooled_values
WITH levels AS (
    SELECT
        *,
        lag(year) OVER series AS previous_year,
        lag(value) OVER series AS previous,
        quantile_disc(value, 0.5) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            AS level_before,
        quantile_disc(value, 0.5) OVER (series ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
            AS level_after
    FROM pooled_values
    WHERE unit IN ('Anzahl', 'in Tagen', 'in Prozent') AND value > 0
    WINDOW series AS (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit
        ORDER BY year
    )
    QUALIFY count(*) OVER (series ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) = 6
), jumps AS (
    SELECT * EXCLUDE (value, previous), level_after / level_before AS ratio
    FROM levels
    WHERE least(value, level_after) / greatest(previous, level_before) > 1.2
       OR least(previous, level_before) / greatest(value, level_after) > 1.2
)
SELECT *, EXISTS (
    FROM region_successions AS s
    WHERE s.publisher_id = jumps.publisher_id AND region IN (old_region, new_region)
      AND year(effective_on) > previous_year AND year(effective_on) <= year
) AS territorial
FROM jumps
WINDOW series AS (
    PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit
    ORDER BY year
)
QUALIFY list_filter(
    [ratio * lag(ratio) OVER series, ratio * lead(ratio) OVER series],
    lambda product: product > 0.9 AND product < 1.1
) = []
