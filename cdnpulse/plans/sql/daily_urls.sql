SELECT day, domain, service_id, agent_id, user_id, url, count(*) AS visits, count_if(ref_host <> domain) AS inbound, min(mark) AS mark
FROM accepted GROUP BY ALL
