-- Prediction and confidence per line: naive Bayes, single-class keys, or no model.
{nb_scores}
{best_class}