SELECT host, domain, registered, service_id, agent_id, user_id, rate FROM resolved
