-- Accounts of labelled training rows without an expense type, per market.
{labelled_keyed}
SELECT market, gl_account, count(*) AS n_rows FROM labelled
WHERE expense_type IS NULL OR trim(expense_type) = ''
GROUP BY market, gl_account
