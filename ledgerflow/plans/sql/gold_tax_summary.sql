-- Gold summary per expense type and month over the current silver rows.
{landing}
SELECT expense_type, strftime(posted_on, '%Y-%m') AS month, count(*) AS n_expenses,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount, count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM silver GROUP BY ALL
