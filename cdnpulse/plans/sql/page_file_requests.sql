SELECT day, domain, mark, service_id, agent_id, user_id, count(*) AS requests, count_if(is_page) AS pages, count_if(NOT is_page) AS files,
  SUM(bytes) AS bytes, min(hour(ts)) AS hour
FROM accepted GROUP BY ALL
