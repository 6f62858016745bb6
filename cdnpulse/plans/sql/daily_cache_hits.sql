, merged AS (
  SELECT day, domain, mark, service_id, agent_id, user_id, hits, requests, hit_bytes, bytes FROM (SELECT DISTINCT * FROM hit_history)
  UNION ALL
  SELECT day, domain, mark, service_id, agent_id, user_id, count_if(is_hit), count(*), SUM(CASE WHEN is_hit THEN bytes ELSE 0 END), SUM(bytes) FROM accepted GROUP BY ALL
)
SELECT day, domain, mark, service_id, agent_id, user_id, SUM(hits) AS hits, SUM(requests) AS requests, SUM(hit_bytes) AS hit_bytes, SUM(bytes) AS bytes
FROM merged GROUP BY ALL
