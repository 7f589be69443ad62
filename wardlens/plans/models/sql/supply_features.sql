-- The raw features of peer_clusters and supply_index.
-- uses: capacity_by_state staffing_by_state
SELECT publisher_id, region, beds_per_100k, icu_beds_per_100k, utilization_pct, nursing_fte_per_bed
FROM capacity_by_state
JOIN staffing_by_state USING (publisher_id, region)
