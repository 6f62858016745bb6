SELECT file_name AS batch_id, day, domain, mark, service_id, agent_id, user_id, bucket, node_ip,
  SUM(bytes * 8) AS bits, SUM(CASE WHEN NOT is_hit THEN bytes * 8 ELSE 0 END) AS miss_bits
FROM accepted GROUP BY ALL
