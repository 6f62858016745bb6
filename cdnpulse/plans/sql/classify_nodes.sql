SELECT DISTINCT p.node_ip, n.node_ip IS NOT NULL AS domestic
FROM parsed_lines p LEFT JOIN domestic_nodes n ON p.node_ip = n.node_ip WHERE p.parsed
