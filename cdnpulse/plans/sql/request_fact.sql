-- Request fact over the input tables, written for DuckDB as an independent
-- statement of the parsing, validation and enrichment rules.  It is the
-- common prefix (a list of CTEs without the leading WITH) of the reference
-- queries in this folder.
p0 AS (
  SELECT file_name, line_no, value, regexp_replace(value, '\r$', '') AS line
  FROM log_lines
),
p1 AS (
  SELECT file_name, line_no, value,
    regexp_matches(line, '(?s)^([^ ]+) +[^ ]+ +[^ ]+ +([^ ]+) +([^ ]+) +"([^ ]+) +([^/ ]*)/+([^/ ]+)/+([^ ]*) +[^"]*" +([^ ]+) +([^ ]+)( .*)?$') AS parsed,
    regexp_extract(line, '(?s)^([^ ]+) +[^ ]+ +[^ ]+ +([^ ]+) +([^ ]+) +"([^ ]+) +([^/ ]*)/+([^/ ]+)/+([^ ]*) +[^"]*" +([^ ]+) +([^ ]+)( .*)?$',
      ['client_ip', 'date_text', 'time_text', 'method', 'scheme', 'host', 'url', 'status_text', 'size_text', 'rest']) AS h
  FROM p0
),
p2 AS (
  SELECT file_name, line_no, value, parsed, h.*,
    regexp_extract(h.rest, '^[^"]*"([^"]*)"', 1) AS referrer,
    regexp_extract(h.rest, '^[^"]*"[^"]*"[^"]*"([^"]*)"', 1) AS user_agent,
    regexp_extract(h.rest, '(?s)^[^"]*"[^"]*"[^"]*"[^"]*"(.*)$', 1) AS after_q
  FROM p1
),
p3 AS (
  SELECT *, regexp_extract(after_q, '(?s)^ +([^ :]*)[^ ]*(?: +([^ ]+))?(?: +([^ ]+))?(?: +([^ ]+))?(?:.* ([^ ]+))?.*$',
      ['cache_status', 'upload_text', 't_down', 't_origin', 'node_ip']) AS t
  FROM p2
),
parsed_lines AS (
  SELECT file_name, line_no, value AS raw_line, parsed,
    CASE WHEN parsed THEN client_ip END AS client_ip,
    CASE WHEN parsed AND regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              AND regexp_matches(time_text, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN parsed THEN method END AS method,
    CASE WHEN parsed THEN scheme END AS scheme,
    CASE WHEN parsed THEN host END AS host,
    CASE WHEN parsed THEN url END AS url,
    CASE WHEN parsed AND regexp_matches(status_text, '^[0-9]+$') THEN TRY_CAST(status_text AS INTEGER) END AS status,
    CASE WHEN parsed AND regexp_matches(size_text, '^([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(size_text AS DECIMAL(20,3)) END AS raw_bytes,
    CASE WHEN parsed THEN rest <> '' END AS has_rest,
    CASE WHEN parsed THEN referrer END AS referrer,
    CASE WHEN parsed THEN user_agent END AS user_agent,
    CASE WHEN parsed THEN t.cache_status END AS cache_status,
    CASE WHEN parsed THEN (CASE WHEN t.upload_text IN ('', '-') THEN 0::DECIMAL(20,3)
         WHEN regexp_matches(t.upload_text, '^([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST(t.upload_text AS DECIMAL(20,3)) END) END AS upload_bytes,
    CASE WHEN parsed THEN t.t_down END AS t_down,
    CASE WHEN parsed THEN t.t_origin END AS t_origin,
    CASE WHEN parsed THEN t.node_ip END AS node_ip
  FROM p3
),
reg_lines AS (
  SELECT line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM domain_conf
),
reg_fields AS (
  SELECT line_no, string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM reg_lines WHERE line <> ''
),
reg_rows AS (
  SELECT line_no,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pattern,
    CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS service_id,
    CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS agent_id,
    CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS user_id,
    CAST(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(9,6)) AS rate
  FROM reg_fields WHERE len(f) >= 5
),
registry AS (
  SELECT pattern, service_id, agent_id, user_id, rate, line_no FROM reg_rows
  QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY line_no DESC) = 1
),
domestic_nodes AS (
  SELECT DISTINCT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS node_ip
  FROM node_conf WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
rng AS (SELECT DISTINCT ip_start, ip_end, area, isp FROM ip_ranges),
rng_basic AS (
  SELECT *, CASE WHEN ip_start > ip_end THEN 'reversed'
                 WHEN ip_start < 0 OR ip_end > 4294967295 THEN 'out_of_range' END AS basic
  FROM rng
),
rng_checked AS (
  SELECT a.ip_start, a.ip_end, a.area, a.isp,
    COALESCE(a.basic, CASE WHEN EXISTS (
      SELECT 1 FROM rng_basic b WHERE b.basic IS NULL
        AND NOT (b.ip_start = a.ip_start AND b.ip_end = a.ip_end
                 AND b.area IS NOT DISTINCT FROM a.area AND b.isp IS NOT DISTINCT FROM a.isp)
        AND b.ip_start <= a.ip_end AND a.ip_start <= b.ip_end) THEN 'overlap' END) AS reason
  FROM rng_basic a
),
usable_ranges AS (SELECT * FROM rng_checked WHERE reason IS NULL),
host_labels AS (
  SELECT host, CASE WHEN regexp_replace(host, '\.+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(host, '\.+$', ''), '.') END AS l
  FROM (SELECT DISTINCT host FROM parsed_lines WHERE parsed)
),
host_cands AS (
  SELECT host, -1 AS pos, host AS cand FROM host_labels
  UNION ALL
  SELECT host, n AS pos, '*.' || array_to_string(l[len(l) - n + 1:], '.') AS cand
  FROM (SELECT host, l, unnest(range(least(2, len(l)), len(l) + 1)) AS n FROM host_labels)
),
host_match AS (
  SELECT c.host, arg_min(r.pattern, c.pos) AS pattern
  FROM host_cands c JOIN registry r ON c.cand = r.pattern GROUP BY c.host
),
resolved AS (
  SELECT h.host,
    CASE WHEN m.pattern IS NULL THEN h.host
         WHEN starts_with(m.pattern, '.') THEN '*' || m.pattern ELSE m.pattern END AS domain,
    m.pattern IS NOT NULL AS registered,
    COALESCE(r.service_id, 0) AS service_id, COALESCE(r.agent_id, 0) AS agent_id,
    COALESCE(r.user_id, 0) AS user_id, COALESCE(r.rate, 1)::DECIMAL(9,6) AS rate
  FROM host_labels h LEFT JOIN host_match m ON h.host = m.host
  LEFT JOIN registry r ON m.pattern = r.pattern
),
judged AS (
  SELECT p.*, s.domain, s.registered, s.service_id, s.agent_id, s.user_id, s.rate,
    CASE WHEN NOT p.parsed THEN 'malformed'
         WHEN p.method = 'HTCP_CLR' THEN 'cache_clear'
         WHEN p.status IS NULL OR p.raw_bytes IS NULL OR p.ts IS NULL OR NOT p.has_rest THEN 'malformed'
         WHEN NOT s.registered AND p.status <> 200 THEN 'unregistered_error'
         WHEN p.user_agent = 'PowerPurge' AND p.referrer <> '-' THEN 'purge' END AS reject_reason
  FROM parsed_lines p LEFT JOIN resolved s ON p.host = s.host
),
acc0 AS (
  SELECT j.*, n.node_ip IS NOT NULL AS domestic,
    CASE WHEN regexp_matches(j.client_ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
              AND list_bool_and(list_transform(string_split(j.client_ip, '.'), lambda x: CAST(x AS BIGINT) <= 255))
         THEN list_reduce(list_transform(string_split(j.client_ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
    END AS ip_num,
    regexp_extract(regexp_extract(j.url, '^[^?#]*', 0), '(?s)^.+[.]([^.]*)$', 1) AS ext
  FROM judged j LEFT JOIN domestic_nodes n ON j.node_ip = n.node_ip
  WHERE j.reject_reason IS NULL
),
accepted AS (
  SELECT a.file_name, a.line_no, a.client_ip, a.ts, CAST(a.ts AS DATE) AS day, a.method, a.scheme,
    a.host, a.url, a.status, a.raw_bytes, a.referrer, a.user_agent, a.cache_status, a.node_ip,
    a.domain, a.registered, a.service_id, a.agent_id, a.user_id, a.rate, a.domestic,
    CAST(a.raw_bytes * a.rate AS DECIMAL(30,9)) AS bytes,
    date_trunc('minute', a.ts) - to_minutes(minute(a.ts) % 5) AS bucket,
    (CASE WHEN a.domestic THEN 10 ELSE 20 END + CASE WHEN lower(a.scheme) = 'https:' THEN 4 ELSE 3 END) AS mark,
    (contains(a.cache_status, 'HIT') OR contains(a.cache_status, 'UNMODIFIED')) AS is_hit,
    a.ext,
    (a.ext IN ('htm', 'html', 'xhtml', 'asp', 'aspx', 'php', 'jsp', 'shtml')
      OR regexp_matches(a.url, '^[^?#][^.?#]*[?#]')) AS is_page,
    a.ext IN ('jpg', 'png', 'gif', 'bmp', 'tiff', 'psd', 'ai', 'exif', 'pcx') AS is_image,
    regexp_extract(a.referrer, '^[^/-]*/+([^/ ]*)', 1) AS ref_host,
    CASE WHEN a.referrer = '-' AND length(a.user_agent) > 12 AND NOT contains(a.user_agent, 'PowerCDN') THEN
      CASE WHEN contains(lower(a.user_agent), 'baiduspider') THEN 1
           WHEN contains(lower(a.user_agent), 'googlebot') THEN 2
           WHEN contains(lower(a.user_agent), 'slurp') THEN 3
           WHEN contains(lower(a.user_agent), 'sogou') THEN 4
           WHEN contains(lower(a.user_agent), 'yodaobot') THEN 5
           WHEN contains(lower(a.user_agent), 'youdaobot') THEN 6
           WHEN contains(lower(a.user_agent), 'qihoobot') THEN 7
           WHEN contains(lower(a.user_agent), 'sosospider') THEN 8
           WHEN contains(lower(a.user_agent), 'bingbot') THEN 9 ELSE 0 END
      ELSE 0 END AS crawler_type,
    a.ip_num,
    COALESCE(u.area, 0) AS area, COALESCE(u.isp, 0) AS isp,
    a.raw_line
  FROM acc0 a LEFT JOIN usable_ranges u ON a.ip_num BETWEEN u.ip_start AND u.ip_end
),
site_refs AS (
  SELECT *,
    regexp_replace(ref_host, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ref_trim,
    regexp_replace(regexp_replace(ref_host, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.+$', '') AS r_h,
    regexp_replace(domain, '\.+$', '') AS d_h
  FROM accepted
),
external_refs AS (
  SELECT * FROM site_refs
  WHERE ref_trim <> '' AND NOT contains(ref_trim, domain)
    AND (CASE WHEN r_h LIKE '%.com.cn%' OR r_h LIKE '%.net.cn%' OR r_h LIKE '%.org.cn%' OR r_h LIKE '%.gov.cn%' OR r_h LIKE '%.edu.cn%'
              THEN array_to_string(string_split(r_h, '.')[-3:], '.') ELSE array_to_string(string_split(r_h, '.')[-2:], '.') END)
     <> (CASE WHEN d_h LIKE '%.com.cn%' OR d_h LIKE '%.net.cn%' OR d_h LIKE '%.org.cn%' OR d_h LIKE '%.gov.cn%' OR d_h LIKE '%.edu.cn%'
              THEN array_to_string(string_split(d_h, '.')[-3:], '.') ELSE array_to_string(string_split(d_h, '.')[-2:], '.') END)
)
