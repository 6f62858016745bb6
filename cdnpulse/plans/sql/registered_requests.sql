SELECT file_name, line_no, host, domain, CASE WHEN registered THEN 'registered' ELSE 'unregistered' END AS side FROM accepted
