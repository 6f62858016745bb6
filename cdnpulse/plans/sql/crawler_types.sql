SELECT file_name, line_no, user_agent, crawler_type FROM accepted
