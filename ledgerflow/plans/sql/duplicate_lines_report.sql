-- Line ids delivered more than once, and whether all copies are identical.
SELECT line_id, count(*) AS n_copies, count(DISTINCT j) = 1 AS identical
FROM (SELECT line_id, to_json(journal_lines) AS j FROM journal_lines)
GROUP BY line_id HAVING count(*) >= 2
