SELECT file_name, line_no, referrer, ref_host FROM accepted
