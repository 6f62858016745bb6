SELECT pattern, service_id, agent_id, user_id, rate, line_no FROM registry
