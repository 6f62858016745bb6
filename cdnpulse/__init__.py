"""cdnpulse: CDN edge access-log analytics on Apache Spark.

Raw access-log lines (files or a message topic) are parsed, validated and
attributed to customer domains, enriched with cache, content, crawler,
referrer and client-location attributes, and rolled up into five-minute
bandwidth and daily reports.  Everything is expressed with the DataFrame
API so Catalyst and whole-stage code generation do the physical work.

Package layout:

- ``sources``   readers for log lines, message topics, the domain registry,
                the domestic node list, IP ranges and published history
- ``functions`` Column expressions for the derived request attributes
- ``operators`` parsing, validation, dimension lookups, enrichment,
                reports and daily merges, table exports
- ``sinks``     partial reports, daily tables, bandwidth table, archive,
                host list and forwarding
- ``plans``     end-to-end batch jobs and the named query catalogue
- ``streaming`` Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
