SELECT day, domain, mark, service_id, agent_id, user_id, url, count(*) AS visits, count_if(ref_host <> domain) AS inbound FROM accepted GROUP BY ALL
