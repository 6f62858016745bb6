SELECT file_name, line_no, status, raw_bytes, ts, node_ip FROM parsed_lines
WHERE parsed AND status IS NOT NULL AND raw_bytes IS NOT NULL AND ts IS NOT NULL AND has_rest
