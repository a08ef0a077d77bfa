-- The 10 largest net-off groups per market (null is a group value), ties by values null first.
{group_settings}
, named AS (
  SELECT l.*, s.n_names FROM grouped l JOIN names s ON s.market = l.market
  WHERE s.n_names IS NOT NULL AND len(s.n_names) > 0
), vals AS (
  SELECT market, amount,
         list_transform(n_names, lambda n: CASE n WHEN 'GLAccount' THEN gl_account
                                                  WHEN 'OperatingLocation' THEN operating_location
                                                  WHEN 'ProfitCenter' THEN profit_center
                                                  WHEN 'TEXT(S4Journal)' THEN journal_text
                                                  WHEN 'Amount(Base)' THEN amount_base END) AS group_values
  FROM named
), g AS (
  SELECT market, group_values, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
  FROM vals GROUP BY market, group_values
), r AS (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY n_lines DESC,
             group_values[1] ASC NULLS FIRST, group_values[2] ASC NULLS FIRST, group_values[3] ASC NULLS FIRST,
             group_values[4] ASC NULLS FIRST, group_values[5] ASC NULLS FIRST) AS rank
  FROM g
)
SELECT market, CAST(rank AS INTEGER) AS rank, group_values, n_lines, total_amount FROM r WHERE rank <= 10
