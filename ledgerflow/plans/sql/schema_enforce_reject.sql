-- Rejected landed CSV records with the first failing check.
{landing}
SELECT landing_id, file_name, line_no, reason, record FROM checked WHERE reason IS NOT NULL
