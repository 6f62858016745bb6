SELECT day, domain, mark, service_id, agent_id, user_id,
  count_if(is_hit) AS hits, count(*) AS requests,
  SUM(CASE WHEN is_hit THEN bytes ELSE 0 END) AS hit_bytes, SUM(bytes) AS bytes
FROM accepted GROUP BY ALL
