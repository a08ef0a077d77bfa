-- (fragment) 80/20 hold-out of every trained key: ceil(n/5) test rows; stratified keys give each class
-- floor(n_c/5) plus one for the classes with the largest n_c mod 5 (ties by class); rows ranked by md5 of the id
{key_types}
, tr AS (SELECT k.*, t.n_rows FROM keyed k JOIN key_types t USING (market, key) WHERE t.type = 'trained'),
cls AS (SELECT market, key, class, count(*) AS n_c FROM tr GROUP BY ALL),
prof AS (SELECT market, key, sum(n_c) AS n, min(n_c) >= 5 AND count(*) > 1 AS stratified FROM cls GROUP BY ALL),
q AS (
  SELECT c.*, p.stratified, (p.n + 4) // 5 AS key_quota,
         c.n_c // 5 + CASE WHEN row_number() OVER (PARTITION BY c.market, c.key ORDER BY c.n_c % 5 DESC, c.class)
                                <= (p.n + 4) // 5 - sum(c.n_c // 5) OVER (PARTITION BY c.market, c.key) THEN 1 ELSE 0 END AS class_quota
  FROM cls c JOIN prof p USING (market, key)
), ranked AS (
  SELECT tr.market, tr.key, tr.row_id, tr.class, tr.journal_text, tr.toks, q.stratified, q.class_quota, q.key_quota,
         row_number() OVER (PARTITION BY tr.market, tr.key, tr.class ORDER BY md5(CAST(tr.row_id AS VARCHAR)), tr.row_id) AS rc,
         row_number() OVER (PARTITION BY tr.market, tr.key ORDER BY md5(CAST(tr.row_id AS VARCHAR)), tr.row_id) AS rk
  FROM tr JOIN q USING (market, key, class)
), split AS (
  SELECT *, CASE WHEN stratified THEN rc <= class_quota ELSE rk <= key_quota END AS is_test FROM ranked
)
