-- Per-class precision, recall and F1 on held-out rows, with macro F1 and accuracy per key.
{holdout_eval}
SELECT market, key, label, support, precision, recall, f1, macro_f1, accuracy FROM evaluation
