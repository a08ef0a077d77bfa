-- Naive Bayes on tf-idf weights, all rows of every trained key: priors and smoothed term log-probabilities.
{key_types}
, tk AS (SELECT k.* FROM keyed k JOIN key_types t USING (market, key) WHERE t.type = 'trained'),
n AS (SELECT market, key, count(*) AS n FROM tk GROUP BY ALL),
tf AS (SELECT market, key, row_id, class, term, count(*) AS tf
       FROM (SELECT market, key, row_id, class, unnest(toks) AS term FROM tk) GROUP BY ALL),
df AS (SELECT market, key, term, count(*) AS df FROM tf GROUP BY ALL),
w AS (
  SELECT tf.*, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw
  FROM tf JOIN df USING (market, key, term) JOIN n USING (market, key)
), wn AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY market, key, row_id)) AS weight FROM w),
classes AS (SELECT market, key, class, count(*) AS n_c FROM tk GROUP BY ALL),
vocab AS (SELECT market, key, term FROM df),
v AS (SELECT market, key, count(*) AS v FROM vocab GROUP BY ALL),
grid AS (SELECT c.market, c.key, c.class, c.n_c, vo.term FROM classes c JOIN vocab vo USING (market, key)),
ws AS (SELECT market, key, class, term, sum(weight) AS ws FROM wn GROUP BY ALL),
filled AS (SELECT g.*, coalesce(ws.ws, 0) AS weight_sum FROM grid g LEFT JOIN ws USING (market, key, class, term)),
tot AS (SELECT market, key, class, sum(weight_sum) AS s FROM filled GROUP BY ALL)
SELECT f.market, f.key, f.class, f.term, f.weight_sum,
       ln(f.weight_sum + 1) - ln(tot.s + v.v) AS log_prob, ln(f.n_c / n.n) AS log_prior
FROM filled f JOIN tot USING (market, key, class) JOIN v USING (market, key) JOIN n USING (market, key)
