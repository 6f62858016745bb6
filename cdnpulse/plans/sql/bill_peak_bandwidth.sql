, served AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM accepted WHERE registered),
size AS (SELECT month, 288 * count(DISTINCT day) AS buckets FROM served GROUP BY month),
per_bucket AS (SELECT month, service_id, agent_id, user_id, bucket, SUM(bytes * 8) AS bits FROM served GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY month, service_id, agent_id, user_id ORDER BY bits DESC, bucket) AS place
  FROM per_bucket JOIN size USING (month))
SELECT month, service_id, agent_id, user_id, buckets, SUM(bits) AS bits, MAX(bits) AS peak_bits,
  MIN(bucket) FILTER (WHERE place = 1) AS peak_bucket,
  COALESCE(MAX(bits) FILTER (WHERE place = buckets // 20 + 1), 0) AS p95_bits
FROM placed GROUP BY month, service_id, agent_id, user_id, buckets
