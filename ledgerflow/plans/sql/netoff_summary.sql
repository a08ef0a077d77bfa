-- Per market and period: lines, netted lines and amounts, open amounts, null amounts.
{group_settings}
, cand AS (SELECT *, n_complete AND n_sum <> 0 AND amount IS NOT NULL AS is_cand FROM grouped),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY market, n1, n2, n3, n4, n5, abs(amount), amount < 0, is_cand ORDER BY line_id) AS rn,
         count(*) FILTER (WHERE amount >= 0) OVER (PARTITION BY market, n1, n2, n3, n4, n5, abs(amount), is_cand) AS n_pos,
         count(*) FILTER (WHERE amount < 0) OVER (PARTITION BY market, n1, n2, n3, n4, n5, abs(amount), is_cand) AS n_neg
  FROM cand
), flagged AS (
  SELECT *, (n_complete AND n_sum = 0) OR (is_cand AND rn <= least(n_pos, n_neg)) AS yes FROM ranked
)
SELECT market, mtd_period, count(*) AS n_lines, count(*) FILTER (WHERE yes) AS n_netoff,
       coalesce(sum(amount) FILTER (WHERE yes), 0)::DECIMAL(28,2) AS netoff_amount,
       coalesce(sum(amount) FILTER (WHERE NOT yes), 0)::DECIMAL(28,2) AS open_amount,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM flagged GROUP BY market, mtd_period
