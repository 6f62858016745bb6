, hours AS (SELECT date_trunc('hour', ts) AS hour, domain, ip_num, bytes FROM accepted),
clients AS (SELECT hour, domain, ip_num, count(*) AS requests, SUM(bytes) AS bytes FROM hours WHERE ip_num IS NOT NULL GROUP BY ALL),
shares AS (SELECT c.*,
    (SELECT SUM(bytes) FROM hours h WHERE h.domain = c.domain AND h.hour = c.hour) AS all_bytes,
    (SELECT SUM(bytes) FROM hours h WHERE h.domain = c.domain AND h.hour < c.hour) AS all_before,
    COALESCE((SELECT SUM(bytes) FROM hours h WHERE h.domain = c.domain AND h.ip_num = c.ip_num AND h.hour < c.hour), 0) AS before
  FROM clients c)
SELECT hour, domain, ip_num, requests, bytes, CAST(bytes AS DOUBLE) / CAST(all_bytes AS DOUBLE) AS share,
  CAST(before AS DOUBLE) / CAST(all_before AS DOUBLE) AS usual_share
FROM shares
WHERE all_bytes > 0 AND all_before > 0 AND requests >= 10 AND share >= 0.1 AND share >= 5 * usual_share
