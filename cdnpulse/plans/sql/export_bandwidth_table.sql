SELECT mark, service_id AS serviceid, agent_id AS agentid, user_id AS userid, domain,
  year(bucket) AS years, month(bucket) AS months, day(bucket) AS days, hour(bucket) AS hours, minute(bucket) AS minute,
  node_ip AS cdnip, CAST(SUM(bytes * 8) AS DOUBLE) AS bandwidth, CAST(SUM(CASE WHEN NOT is_hit THEN bytes * 8 ELSE 0 END) AS DOUBLE) AS miss
FROM accepted GROUP BY day, domain, mark, service_id, agent_id, user_id, bucket, node_ip
