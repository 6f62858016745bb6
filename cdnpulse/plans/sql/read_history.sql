SELECT * FROM hit_history WHERE day = DATE '2025-06-03'
