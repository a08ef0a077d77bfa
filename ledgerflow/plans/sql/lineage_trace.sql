-- Gold rows broken down by the landed file and load batch of their silver rows.
{landing}
SELECT expense_type, strftime(posted_on, '%Y-%m') AS month, file_name, load_batch, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM silver GROUP BY ALL
