SELECT day, domain, raw_line AS line FROM accepted WHERE registered
