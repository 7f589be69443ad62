-- uses: peer_scores
SELECT
    * EXCLUDE (place, regions, median_score, low, high),
    CASE
        WHEN score IS NULL THEN NULL
        WHEN low = high THEN 0
        ELSE (score - low) / (high - low)
    END AS shade
FROM peer_scores
