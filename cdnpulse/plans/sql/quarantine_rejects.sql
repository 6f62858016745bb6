SELECT file_name, line_no, raw_line AS value, reject_reason FROM judged WHERE reject_reason IS NOT NULL
