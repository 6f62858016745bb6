, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, domain, bucket, node_ip, mark, service_id, agent_id, user_id
                               ORDER BY saved_at DESC, bits DESC, miss_bits DESC) AS rn
  FROM failed_rows
)
SELECT batch_id, CAST(bucket AS DATE) AS day, domain, mark, service_id, agent_id, user_id, bucket, node_ip, bits, miss_bits
FROM ranked WHERE rn = 1
