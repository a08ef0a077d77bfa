-- (fragment) lines once per line_id with parsed amount and, per market, which columns form
-- the net-off group (n_*) and the threshold group (t_*), resolved last-wins over all process types
{amount}
, cfg AS (
  SELECT market,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'NET_OFF_GROUPBY') AS n_cols,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'THRESHOLD_GROUPBY') AS t_cols,
         arg_max_null(value, seq) FILTER (WHERE parameter = 'THRESHOLD_AMOUNT') AS t_amount
  FROM run_config
  WHERE process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY') OR process_type IS NULL
  GROUP BY market
), names AS (
  SELECT market, t_amount,
         list_filter(list_transform(string_split(n_cols, ','), lambda x: trim(x)), lambda x: x <> '') AS n_names,
         list_filter(list_transform(string_split(t_cols, ','), lambda x: trim(x)), lambda x: x <> '') AS t_names
  FROM cfg
), flags AS (
  SELECT l.*, s.t_amount,
         s.n_names IS NOT NULL AND len(s.n_names) > 0
           AND len(list_filter(s.n_names, lambda x: x NOT IN ('GLAccount', 'OperatingLocation', 'ProfitCenter', 'TEXT(S4Journal)', 'Amount(Base)'))) = 0
           AND (NOT list_contains(s.n_names, 'GLAccount') OR l.gl_account IS NOT NULL)
           AND (NOT list_contains(s.n_names, 'OperatingLocation') OR l.operating_location IS NOT NULL)
           AND (NOT list_contains(s.n_names, 'ProfitCenter') OR l.profit_center IS NOT NULL)
           AND (NOT list_contains(s.n_names, 'TEXT(S4Journal)') OR l.journal_text IS NOT NULL)
           AND (NOT list_contains(s.n_names, 'Amount(Base)') OR l.amount_base IS NOT NULL) AS n_complete,
         CASE WHEN list_contains(s.n_names, 'GLAccount') THEN l.gl_account END AS n1,
         CASE WHEN list_contains(s.n_names, 'OperatingLocation') THEN l.operating_location END AS n2,
         CASE WHEN list_contains(s.n_names, 'ProfitCenter') THEN l.profit_center END AS n3,
         CASE WHEN list_contains(s.n_names, 'TEXT(S4Journal)') THEN l.journal_text END AS n4,
         CASE WHEN list_contains(s.n_names, 'Amount(Base)') THEN l.amount_base END AS n5,
         s.t_names IS NOT NULL AND len(s.t_names) > 0
           AND len(list_filter(s.t_names, lambda x: x NOT IN ('GLAccount', 'OperatingLocation', 'ProfitCenter', 'TEXT(S4Journal)', 'Amount(Base)'))) = 0
           AND (NOT list_contains(s.t_names, 'GLAccount') OR l.gl_account IS NOT NULL)
           AND (NOT list_contains(s.t_names, 'OperatingLocation') OR l.operating_location IS NOT NULL)
           AND (NOT list_contains(s.t_names, 'ProfitCenter') OR l.profit_center IS NOT NULL)
           AND (NOT list_contains(s.t_names, 'TEXT(S4Journal)') OR l.journal_text IS NOT NULL)
           AND (NOT list_contains(s.t_names, 'Amount(Base)') OR l.amount_base IS NOT NULL) AS t_complete,
         CASE WHEN list_contains(s.t_names, 'GLAccount') THEN l.gl_account END AS t1,
         CASE WHEN list_contains(s.t_names, 'OperatingLocation') THEN l.operating_location END AS t2,
         CASE WHEN list_contains(s.t_names, 'ProfitCenter') THEN l.profit_center END AS t3,
         CASE WHEN list_contains(s.t_names, 'TEXT(S4Journal)') THEN l.journal_text END AS t4,
         CASE WHEN list_contains(s.t_names, 'Amount(Base)') THEN l.amount_base END AS t5
  FROM lines l LEFT JOIN names s ON s.market = l.market
), grouped AS (
  SELECT *,
         CASE WHEN n_complete THEN coalesce(sum(amount) OVER (PARTITION BY market, n1, n2, n3, n4, n5, n_complete), 0) END AS n_sum,
         CASE WHEN t_complete THEN coalesce(sum(amount) OVER (PARTITION BY market, t1, t2, t3, t4, t5, t_complete), 0) END AS t_sum
  FROM flags
)
