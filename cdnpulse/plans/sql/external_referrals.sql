SELECT file_name, line_no, day, domain, ref_trim AS ref_host FROM external_refs
