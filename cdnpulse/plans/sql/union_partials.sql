SELECT day, domain, mark, service_id, agent_id, user_id, hits, requests, hit_bytes, bytes, batch_id, 'history' AS source FROM hit_history
UNION ALL
SELECT day, domain, mark, service_id, agent_id, user_id, count_if(is_hit) AS hits, count(*) AS requests,
  SUM(CASE WHEN is_hit THEN bytes ELSE 0 END) AS hit_bytes, SUM(bytes) AS bytes, 'new' AS batch_id, 'new' AS source
FROM accepted GROUP BY ALL
