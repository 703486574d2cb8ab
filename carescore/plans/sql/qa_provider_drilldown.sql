SELECT * FROM composite_score_detail WHERE providerid = 1000007
