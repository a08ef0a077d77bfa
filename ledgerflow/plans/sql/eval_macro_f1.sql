-- Hold-out macro F1 and number of labels per trained key.
{holdout_eval}
SELECT market, key, avg(f1) AS macro_f1, count(*) AS n_labels FROM evaluation GROUP BY market, key
