-- Hold-out accuracy and test rows per trained key.
{holdout_eval}
SELECT market, key, first(accuracy) AS accuracy, sum(support) AS test_rows FROM evaluation GROUP BY market, key
