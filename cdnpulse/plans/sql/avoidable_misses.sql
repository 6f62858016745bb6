, served AS (SELECT * FROM accepted WHERE method = 'GET' AND status = 200),
judged_misses AS (SELECT *, NOT is_hit AND EXISTS (
    SELECT 1 FROM served e WHERE e.node_ip = s.node_ip AND e.host = s.host AND e.url = s.url
      AND e.ts < s.ts AND e.ts >= s.ts - INTERVAL 24 HOUR) AS again
  FROM served s)
SELECT day, domain, host, url, count(*) AS requests, count(*) FILTER (WHERE NOT is_hit) AS misses,
  count(*) FILTER (WHERE again) AS avoidable, SUM(bytes) FILTER (WHERE again) AS avoidable_bytes
FROM judged_misses GROUP BY day, domain, host, url HAVING bool_or(again)
