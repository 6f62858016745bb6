SELECT file_name, line_no, client_ip, ts, CAST(ts AS DATE) AS day, method, scheme, host, url, status, raw_bytes, has_rest, referrer, user_agent, cache_status, upload_bytes, t_down, t_origin, node_ip, raw_line
FROM parsed_lines WHERE parsed
