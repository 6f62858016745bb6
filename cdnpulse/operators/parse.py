"""Split raw access-log lines into request fields.

Layout of a line (runs of spaces separate tokens, tabs do not)::

    client ident user yyyy-MM-dd HH:mm:ss "METHOD scheme//host/url PROTO"
    status size "referrer" "agent" cache:hierarchy upload t_down t_origin ... node

Parsing is deliberately loose: status, size and time are captured as text
and validated afterwards, so the validation step can say what was wrong.

Each line is matched by two regular expressions, each run once: the head
pattern (request, status, size, the two quoted fields) and the tail pattern
(cache field, upload size, timings, node).  ``regexp_replace`` rewrites a
matching text into its captured groups joined by '\\n', which a line cannot
contain, and ``split`` cuts them apart; a non-matching text comes back
unchanged as one part.  A text that does hold '\\n' (a message value, say) is
escaped first, so the result is exact for every input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request head: client, date, time, method, scheme, host, url, status, size,
# then the rest of the line after the size (absent when the line ends there)
# with, inside it, the first two quoted fields and the text after them.
HEAD_PATTERN = (
    r'(?s)^([^ ]+) +[^ ]+ +[^ ]+ +([^ ]+) +([^ ]+) +"([^ ]+) +([^/ ]*)/+([^/ ]+)/+'
    r'([^ ]*) +[^"]*" +([^ ]+) +([^ ]+)'
    r'( [^"]*(?:"([^"]*)"(?:[^"]*"([^"]*)"(.*))?)?.*)?$')
HEAD_FIELDS = ("client_ip", "date_text", "time_text", "method", "scheme", "host",
               "url", "status_text", "size_text", "rest", "referrer", "user_agent",
               "after_quotes")

# After the two quoted fields: cache token (status before ':'), upload size,
# two timing tokens, and the last remaining token as the edge node.
TAIL_PATTERN = (
    r'(?s)^ +([^ :]*)[^ ]*(?: +([^ ]+))?(?: +([^ ]+))?(?: +([^ ]+))?(?:.* ([^ ]+))?.*$')
TAIL_FIELDS = ("cache_status", "upload_text", "t_down", "t_origin", "node_ip")

PARSED_COLUMNS = (
    "client_ip", "ts", "day", "method", "scheme", "host", "url", "status",
    "raw_bytes", "has_rest", "referrer", "user_agent", "cache_status",
    "upload_bytes", "t_down", "t_origin", "node_ip")

_NL = "\n"
# Escape for texts holding '\n': '\u0001' -> '\u0001b', then '\n' -> '\u0001a'.
# None of the three characters is special to the patterns above, so group
# boundaries are unchanged; each group is unescaped in reverse order.
_ESC = "\u0001"


def _escaped(text: Column) -> Column:
    """``text`` without '\\n': unchanged, or escaped if it holds one."""
    escaped = F.regexp_replace(F.regexp_replace(text, _ESC, _ESC + "b"), _NL, _ESC + "a")
    return F.when(F.instr(text, _NL) == 0, text).otherwise(escaped)


def _cut(escaped: Column, pattern: str, n: int) -> Column:
    """The ``n`` groups of ``pattern``; one part when it does not match."""
    template = _NL.join(f"${i}" for i in range(1, n + 1))
    return F.split(F.regexp_replace(escaped, pattern, template), _NL, n)


def _groups(text: Column, parts: Column, n: int) -> Column:
    """Array of the ``n`` groups cut from the escaped ``text`` (non-participating
    groups are ''), or null when the pattern does not match."""
    unescaped = F.transform(
        parts, lambda g: F.regexp_replace(F.regexp_replace(g, _ESC + "a", _NL), _ESC + "b", _ESC))
    return F.when(F.size(parts) == n, F.when(F.instr(text, _NL) == 0, parts).otherwise(unescaped))


def strip_one_cr(value: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(value, r"\r\z", "")


def _timestamp(date_text: Column, time_text: Column) -> Column:
    """Wall-clock time to the second; null unless a real calendar time."""
    shaped = F.concat_ws(" ", date_text, time_text).rlike(
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$")
    return F.when(shaped, F.try_make_timestamp_ntz(
        F.substring(date_text, 1, 4).cast("int"), F.substring(date_text, 6, 2).cast("int"),
        F.substring(date_text, 9, 2).cast("int"), F.substring(time_text, 1, 2).cast("int"),
        F.substring(time_text, 4, 2).cast("int"), F.substring(time_text, 7, 2).cast("int")))


def _number(text: Column) -> Column:
    """decimal(20,3) of digits with at most one decimal point, else null."""
    return F.when(text.rlike(r"^([0-9]+[.]?[0-9]*|[.][0-9]+)$"),
                  text.try_cast("decimal(20,3)"))


def with_parsed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """All lines with the parsed fields as columns (null when unparsable),
    ``parsed`` telling which, and ``raw_line`` = the untouched line.

    The work is staged in projections that name their intermediate results,
    so each pattern is evaluated once per line.  A result that is used more than
    once has a projection of its own, since Spark would repeat its expression.
    """
    keep = [c for c in lines.columns if c != value_col]
    c = F.col
    # ``parsed`` is a plain match of the same pattern: filters on it may be
    # pushed anywhere (below an exchange, into the scan stage) without
    # repeating the costlier group extraction there.
    df = lines.select(*keep, c(value_col).alias("raw_line"), strip_one_cr(c(value_col)).alias("_line"))
    df = df.select(*keep, "raw_line", "_line", c("_line").rlike(HEAD_PATTERN).alias("parsed"),
                   _cut(_escaped(c("_line")), HEAD_PATTERN, len(HEAD_FIELDS)).alias("_parts"))
    df = df.select(*keep, "raw_line", "parsed", _groups(c("_line"), c("_parts"), len(HEAD_FIELDS)).alias("_head"))
    df = df.select(*keep, "raw_line", "parsed",
                   *[F.element_at("_head", i + 1).alias(f"_h_{name}")
                     for i, name in enumerate(HEAD_FIELDS)])
    df = df.withColumn("_parts", _cut(_escaped(c("_h_after_quotes")), TAIL_PATTERN, len(TAIL_FIELDS)))
    df = df.withColumn("_tail", _groups(c("_h_after_quotes"), c("_parts"), len(TAIL_FIELDS)))
    df = df.select(*keep, "raw_line", "parsed", *[f"_h_{n}" for n in HEAD_FIELDS],
                   *[F.coalesce(F.element_at("_tail", i + 1), F.lit("")).alias(f"_t_{name}")
                     for i, name in enumerate(TAIL_FIELDS)])
    upload = c("_t_upload_text")
    ts = _timestamp(c("_h_date_text"), c("_h_time_text"))
    df = df.withColumn("_ts", ts)
    fields = {
        "client_ip": c("_h_client_ip"),
        "ts": c("_ts"),
        "day": F.to_date(c("_ts")),
        "method": c("_h_method"),
        "scheme": c("_h_scheme"),
        "host": c("_h_host"),
        "url": c("_h_url"),
        "status": F.when(c("_h_status_text").rlike("^[0-9]+$"),
                         c("_h_status_text").try_cast("int")),
        "raw_bytes": _number(c("_h_size_text")),
        "has_rest": c("_h_rest") != "",
        "referrer": c("_h_referrer"),
        "user_agent": c("_h_user_agent"),
        "cache_status": c("_t_cache_status"),
        "upload_bytes": F.when(upload.isin("", "-"), F.lit(0)).otherwise(
            _number(upload)).cast("decimal(20,3)"),
        "t_down": c("_t_t_down"),
        "t_origin": c("_t_t_origin"),
        "node_ip": c("_t_node_ip"),
    }
    return df.select(*keep, *[e.alias(n) for n, e in fields.items()], "parsed", "raw_line")


def parse_logs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per line having the request layout; other lines are absent."""
    return with_parsed(lines, value_col).where(F.col("parsed")).drop("parsed")
