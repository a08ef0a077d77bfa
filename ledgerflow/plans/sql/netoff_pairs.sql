-- Zero-sum groups, then the first min(#positives, #negatives) of each sign per (group, |amount|).
{group_settings}
, cand AS (
  SELECT *, n_complete AND n_sum <> 0 AND amount IS NOT NULL AS is_cand FROM grouped
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY market, n1, n2, n3, n4, n5, abs(amount), amount < 0, is_cand ORDER BY line_id) AS rn,
         count(*) FILTER (WHERE amount >= 0) OVER (PARTITION BY market, n1, n2, n3, n4, n5, abs(amount), is_cand) AS n_pos,
         count(*) FILTER (WHERE amount < 0) OVER (PARTITION BY market, n1, n2, n3, n4, n5, abs(amount), is_cand) AS n_neg
  FROM cand
)
SELECT line_id, market,
       CASE WHEN n_complete AND n_sum = 0 THEN 'Yes'
            WHEN is_cand AND rn <= least(n_pos, n_neg) THEN 'Yes' ELSE 'No' END AS netoff
FROM ranked
