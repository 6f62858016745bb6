"""Writers: per-run partial reports, daily tables, the bandwidth table with
its dead letters, the raw-line archive, the unregistered-host file and the
line forwarder."""
