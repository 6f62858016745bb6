SELECT file_name, COALESCE(reject_reason, 'accepted') AS outcome, count(*) AS lines FROM judged GROUP BY ALL
