SELECT day, domain, mark, service_id, agent_id, user_id, url, count(*) AS attempts, count_if(status = 200 AND ref_host <> domain) AS finished,
  SUM(bytes) AS bytes, max(bytes) AS size
FROM accepted WHERE bytes > 1048576 GROUP BY ALL
