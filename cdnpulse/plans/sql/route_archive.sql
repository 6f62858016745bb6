SELECT CAST(ts AS DATE) AS day, domain, raw_line AS line FROM judged
WHERE parsed AND status IS NOT NULL AND raw_bytes IS NOT NULL AND ts IS NOT NULL AND has_rest AND registered
