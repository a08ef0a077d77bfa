-- (fragment) models fitted on the train part of each trained key, test rows scored, per-label metrics
{split}
, trn AS (SELECT * FROM split WHERE NOT is_test),
tst AS (SELECT * FROM split WHERE is_test),
hn AS (SELECT market, key, count(*) AS n FROM trn GROUP BY ALL),
htf AS (SELECT market, key, row_id, class, term, count(*) AS tf
        FROM (SELECT market, key, row_id, class, unnest(toks) AS term FROM trn) GROUP BY ALL),
hdf AS (SELECT market, key, term, count(*) AS df FROM htf GROUP BY ALL),
hidf AS (SELECT hdf.market, hdf.key, hdf.term, ln((1 + hn.n) / (1 + hdf.df)) + 1 AS idf FROM hdf JOIN hn USING (market, key)),
hw AS (SELECT htf.*, htf.tf * hidf.idf AS raw FROM htf JOIN hidf USING (market, key, term)),
hwn AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY market, key, row_id)) AS weight FROM hw),
hcls AS (SELECT market, key, class, count(*) AS n_c FROM trn GROUP BY ALL),
hv AS (SELECT market, key, count(*) AS v FROM hdf GROUP BY ALL),
hws AS (SELECT market, key, class, term, sum(weight) AS ws FROM hwn GROUP BY ALL),
htot AS (SELECT c.market, c.key, c.class, coalesce(sum(hws.ws), 0) AS s
         FROM hcls c LEFT JOIN hws USING (market, key, class) GROUP BY ALL),
hpri AS (SELECT c.market, c.key, c.class, ln(c.n_c / hn.n) AS log_prior,
                CASE WHEN htot.s + coalesce(hv.v, 0) > 0 THEN ln(htot.s + coalesce(hv.v, 0)) END AS log_norm
         FROM hcls c JOIN hn USING (market, key) JOIN htot USING (market, key, class) LEFT JOIN hv USING (market, key)),
tlt AS (SELECT market, key, row_id, term, count(*) AS tf
        FROM (SELECT market, key, row_id, unnest(toks) AS term FROM tst) GROUP BY ALL),
tlw AS (SELECT tlt.*, tlt.tf * hidf.idf AS raw FROM tlt JOIN hidf USING (market, key, term)),
tlwn AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY market, key, row_id)) AS weight FROM tlw),
tcontrib AS (
  SELECT l.market, l.key, l.row_id, p.class, sum(l.weight * (ln(coalesce(hws.ws, 0) + 1) - p.log_norm)) AS s
  FROM tlwn l JOIN hpri p USING (market, key)
  LEFT JOIN hws ON hws.market = l.market AND hws.key = l.key AND hws.term = l.term AND hws.class = p.class
  GROUP BY ALL
), tscores AS (
  SELECT t.market, t.key, t.row_id, t.class AS truth, p.class, p.log_prior + coalesce(c.s, 0) AS score
  FROM tst t JOIN hpri p USING (market, key)
  LEFT JOIN tcontrib c ON c.market = t.market AND c.key = t.key AND c.row_id = t.row_id AND c.class = p.class
), tpred AS (
  SELECT market, key, row_id, truth, class AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY market, key, row_id ORDER BY score DESC, class ASC) AS rk FROM tscores)
  WHERE rk = 1
), labels AS (
  SELECT market, key, truth AS label FROM tpred UNION SELECT market, key, prediction FROM tpred
), per_label AS (
  SELECT l.market, l.key, l.label,
         count(*) FILTER (WHERE p.truth = l.label) AS support,
         count(*) FILTER (WHERE p.truth = l.label AND p.prediction = l.label) AS tp,
         count(*) FILTER (WHERE p.prediction = l.label) AS n_pred
  FROM labels l JOIN tpred p USING (market, key) GROUP BY ALL
), pr AS (
  SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per_label
), f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM pr),
acc AS (SELECT market, key, avg(CASE WHEN truth = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM tpred GROUP BY ALL),
evaluation AS (
  SELECT f.market, f.key, f.label, f.support, f.precision, f.recall, f.f1,
         avg(f.f1) OVER (PARTITION BY f.market, f.key) AS macro_f1, acc.accuracy
  FROM f JOIN acc USING (market, key)
), results AS (
  SELECT t.market, t.key, t.type, t.n_rows,
         CASE WHEN t.type = 'trained' THEN t.n_rows - (t.n_rows + 4) // 5 WHEN t.type = 'single_class' THEN t.n_rows END AS train_size,
         CASE WHEN t.type = 'trained' THEN (t.n_rows + 4) // 5 WHEN t.type = 'single_class' THEN 0 END AS test_size,
         CASE WHEN t.type = 'trained' THEN e.accuracy END AS test_accuracy,
         CASE WHEN t.type = 'trained' THEN e.macro_f1 END AS test_f1_macro,
         CASE WHEN t.type = 'single_class' THEN (SELECT min(k.class) FROM keyed k WHERE k.market = t.market AND k.key = t.key) END AS class_found
  FROM key_types t LEFT JOIN (SELECT DISTINCT market, key, accuracy, macro_f1 FROM evaluation) e USING (market, key)
)
