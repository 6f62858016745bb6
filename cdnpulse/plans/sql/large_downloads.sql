SELECT file_name, line_no, day, domain, url, status, bytes FROM accepted WHERE bytes > 1048576
