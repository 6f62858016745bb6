SELECT day, domain, mark, service_id, agent_id, user_id, crawler_type, count(*) AS requests FROM accepted WHERE crawler_type <> 0 GROUP BY ALL
