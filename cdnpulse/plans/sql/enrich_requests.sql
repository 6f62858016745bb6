SELECT file_name, line_no, client_ip, ts, day, method, scheme, host, url, status, raw_bytes, referrer, user_agent, cache_status, node_ip,
  domain, registered, service_id, agent_id, user_id, rate, domestic, bytes, bucket, mark, is_hit, ext, is_page, is_image, ref_host,
  crawler_type, ip_num, area, isp
FROM accepted
