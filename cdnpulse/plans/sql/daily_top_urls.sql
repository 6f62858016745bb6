SELECT day, domain, CAST(row_number() OVER (PARTITION BY day, domain ORDER BY count(*) DESC, url) AS INT) AS rank, url,
  count(*) AS visits, count_if(ref_host <> domain) AS inbound
FROM accepted GROUP BY day, domain, url
QUALIFY rank <= 10
