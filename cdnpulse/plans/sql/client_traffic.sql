SELECT day, domain, mark, service_id, agent_id, user_id, ip_num, count(*) AS requests, SUM(bytes) AS bytes FROM accepted GROUP BY ALL
