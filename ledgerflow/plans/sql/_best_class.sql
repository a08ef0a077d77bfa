-- (fragment) the most probable class of every line, by name among equals
, ranked AS (
  SELECT line_id, class, probability, row_number() OVER (PARTITION BY line_id ORDER BY probability DESC, class ASC) AS rk
  FROM probs
), top AS (SELECT line_id, class, probability FROM ranked WHERE rk = 1)
SELECT l.line_id, l.market, l.key,
       CASE WHEN t.type = 'trained' THEN top.class WHEN t.type = 'single_class' THEN
            (SELECT min(k.class) FROM keyed k WHERE k.market = l.market AND k.key = l.key) END AS prediction,
       CASE WHEN t.type = 'trained' THEN top.probability WHEN t.type = 'single_class' THEN 1.0 ELSE 0.0 END AS confidence
FROM lines_keyed l LEFT JOIN key_types t ON t.market = l.market AND t.key = l.key
LEFT JOIN top ON top.line_id = l.line_id
