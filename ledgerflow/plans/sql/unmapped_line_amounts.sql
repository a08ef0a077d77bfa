-- Unmapped lines, their accounts and amounts per market and period.
{amount}
SELECT market, mtd_period, count(*) AS n_lines, count(DISTINCT gl_account) AS n_accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM account_map m WHERE m.market = l.market AND m.account = l.gl_account
                  AND m.process_type IN ('ACCR', 'AP', 'EXP', 'GL', 'PAY'))
GROUP BY market, mtd_period
