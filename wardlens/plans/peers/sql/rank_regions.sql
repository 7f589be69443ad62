-- uses: peer_scores
SELECT * EXCLUDE (median_score, low, high) FROM peer_scores WHERE score IS NOT NULL
