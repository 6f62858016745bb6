SELECT file_name, line_no, method, host, url, status FROM parsed_lines WHERE parsed AND method <> 'HTCP_CLR'
