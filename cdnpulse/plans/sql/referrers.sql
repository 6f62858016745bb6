SELECT day, domain, mark, service_id, agent_id, user_id, ref_trim AS ref_host, count(*) AS requests FROM external_refs GROUP BY ALL
