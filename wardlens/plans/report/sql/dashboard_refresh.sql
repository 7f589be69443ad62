-- uses: format_kpis trend_dataset metric_map metric_ranking capacity_ranking staffing_ranking
SELECT
    p AS publisher_id,
    ready,
    ready::INT * (SELECT count(*) FROM format_kpis WHERE publisher_id = p) AS kpi_rows,
    ready::INT * (SELECT count(*) FROM trend_dataset WHERE publisher_id = p) AS trend_rows,
    ready::INT * (SELECT count(*) FROM metric_map WHERE publisher_id = p) AS map_rows,
    (ready AND p IN (SELECT publisher_id FROM boundary_files))::INT
        * (SELECT count(*) FROM metric_ranking WHERE publisher_id = p) AS ranking_rows,
    ready::INT * (SELECT count(*) FROM capacity_ranking WHERE publisher_id = p) AS capacity_bars,
    ready::INT * (SELECT count(*) FROM staffing_ranking WHERE publisher_id = p) AS staffing_bars
FROM (
    SELECT DISTINCT
        publisher_id AS p,
        publisher_id IN (SELECT publisher_id FROM national_trends) AS ready
    FROM observations
)
