SELECT raw_line AS line FROM accepted WHERE registered
