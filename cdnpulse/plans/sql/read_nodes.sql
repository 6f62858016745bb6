SELECT node_ip FROM domestic_nodes
