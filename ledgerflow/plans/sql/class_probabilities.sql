-- Every class probability of every line whose key has a trained multi-class model.
{nb_scores}
SELECT line_id, class, probability FROM probs
