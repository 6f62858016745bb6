SELECT day, domain, mark, service_id, agent_id, user_id, area, count(*) AS requests, SUM(bytes) AS bytes, count(DISTINCT ip_num) AS unique_ips FROM accepted GROUP BY ALL
