-- Known words of each line under its trained key (first 10 in code-point order), else ''.
{nb_scores}
, known AS (
  SELECT line_id, list_sort(list(DISTINCT term))[1:10] AS words FROM lw GROUP BY line_id
)
SELECT l.line_id, coalesce(array_to_string(k.words, ', '), '') AS influence,
       CAST(coalesce(len(k.words), 0) AS INTEGER) AS n_words
FROM lines_keyed l LEFT JOIN known k USING (line_id)
