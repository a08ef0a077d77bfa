-- Smoothed, L2-normalised tf-idf weight of every term of every keyed training row.
{tokens}
, n AS (SELECT market, key, count(*) AS n FROM keyed GROUP BY market, key),
tf AS (SELECT market, key, row_id, term, count(*) AS tf FROM (SELECT market, key, row_id, unnest(toks) AS term FROM keyed) GROUP BY ALL),
df AS (SELECT market, key, term, count(*) AS df FROM tf GROUP BY ALL),
w AS (
  SELECT tf.market, tf.key, tf.row_id, tf.term, tf.tf, ln((1 + n.n) / (1 + df.df)) + 1 AS idf
  FROM tf JOIN df USING (market, key, term) JOIN n USING (market, key)
)
SELECT market, key, row_id, term, CAST(tf AS INTEGER) AS tf, idf,
       tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY market, key, row_id)) AS weight
FROM w
