SELECT file_name, line_no, bytes, bucket, mark, is_hit FROM accepted
