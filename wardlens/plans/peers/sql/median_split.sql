-- uses: peer_scores
SELECT * EXCLUDE (place, regions, low, high), score >= median_score AS upper_half
FROM peer_scores
WHERE score IS NOT NULL
