SELECT file_name, line_no, day, domain, crawler_type FROM accepted WHERE crawler_type <> 0
