-- (fragment) naive Bayes models of the trained keys of keyed (market, key, row_id, class, toks), and class
-- probabilities of the lines of lines_keyed (line_id, market, key, toks) under them
, tk AS (SELECT k.* FROM keyed k JOIN key_types t USING (market, key) WHERE t.type = 'trained'),
n AS (SELECT market, key, count(*) AS n FROM tk GROUP BY ALL),
tf AS (SELECT market, key, row_id, class, term, count(*) AS tf
       FROM (SELECT market, key, row_id, class, unnest(toks) AS term FROM tk) GROUP BY ALL),
df AS (SELECT market, key, term, count(*) AS df FROM tf GROUP BY ALL),
idf AS (SELECT df.market, df.key, df.term, ln((1 + n.n) / (1 + df.df)) + 1 AS idf FROM df JOIN n USING (market, key)),
w AS (SELECT tf.*, tf.tf * idf.idf AS raw FROM tf JOIN idf USING (market, key, term)),
wn AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY market, key, row_id)) AS weight FROM w),
classes AS (SELECT market, key, class, count(*) AS n_c FROM tk GROUP BY ALL),
v AS (SELECT market, key, count(*) AS v FROM df GROUP BY ALL),
ws AS (SELECT market, key, class, term, sum(weight) AS ws FROM wn GROUP BY ALL),
tot AS (SELECT c.market, c.key, c.class, coalesce(sum(ws.ws), 0) AS s
        FROM classes c LEFT JOIN ws USING (market, key, class) GROUP BY ALL),
priors AS (SELECT c.market, c.key, c.class, ln(c.n_c / n.n) AS log_prior, ln(tot.s + v.v) AS log_norm
           FROM classes c JOIN n USING (market, key) JOIN tot USING (market, key, class) JOIN v USING (market, key)),
lt AS (
  SELECT line_id, market, key, term, count(*) AS tf
  FROM (SELECT l.line_id, l.market, l.key, unnest(l.toks) AS term
        FROM lines_keyed l JOIN key_types t ON t.market = l.market AND t.key = l.key WHERE t.type = 'trained')
  GROUP BY ALL
), lw AS (
  SELECT lt.*, lt.tf * idf.idf AS raw FROM lt JOIN idf USING (market, key, term)
), lwn AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY line_id)) AS weight FROM lw),
contrib AS (
  SELECT l.line_id, p.class, sum(l.weight * (ln(coalesce(ws.ws, 0) + 1) - p.log_norm)) AS s
  FROM lwn l JOIN priors p USING (market, key) LEFT JOIN ws ON ws.market = l.market AND ws.key = l.key
       AND ws.term = l.term AND ws.class = p.class
  GROUP BY l.line_id, p.class
), scores AS (
  SELECT l.line_id, l.market, l.key, p.class, p.log_prior + coalesce(c.s, 0) AS score
  FROM lines_keyed l JOIN key_types t ON t.market = l.market AND t.key = l.key AND t.type = 'trained'
  JOIN priors p ON p.market = l.market AND p.key = l.key
  LEFT JOIN contrib c ON c.line_id = l.line_id AND c.class = p.class
), shifted AS (
  SELECT *, exp(score - max(score) OVER (PARTITION BY line_id)) AS e FROM scores
), probs AS (
  SELECT line_id, market, key, class, e / sum(e) OVER (PARTITION BY line_id) AS probability FROM shifted
)
