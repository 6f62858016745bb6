SELECT file_name, line_no, user_agent, referrer FROM parsed_lines WHERE parsed AND (user_agent <> 'PowerPurge' OR referrer = '-')
