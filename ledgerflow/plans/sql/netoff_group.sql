-- 'Yes' when the line's complete net-off group sums to zero.
{group_settings}
SELECT line_id, market, CASE WHEN n_complete AND n_sum = 0 THEN 'Yes' ELSE 'No' END AS netoff_group FROM grouped
