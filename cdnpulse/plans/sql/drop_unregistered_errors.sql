SELECT file_name, line_no, host, status, registered, domain FROM judged
WHERE parsed AND method <> 'HTCP_CLR' AND status IS NOT NULL AND raw_bytes IS NOT NULL AND ts IS NOT NULL AND has_rest
  AND (registered OR status = 200)
