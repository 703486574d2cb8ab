SELECT level, count(*) AS total_scores FROM composite_score_detail WHERE scoreflag = 'Score' GROUP BY level
