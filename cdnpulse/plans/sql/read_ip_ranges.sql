SELECT ip_start, ip_end, area, isp, reason IS NULL AS usable, reason FROM rng_checked
