"""Column expressions for the derived request attributes.

Every function returns a built-in Spark ``Column`` so the work stays inside
whole-stage generated code; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdnpulse.rules import DEFAULT_RULES, Rules

# Characters up to U+0020 (spaces, tabs, \r, control characters), the set a
# trim of configuration text and referrer hosts removes at both ends.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def trim_blanks(c: Column) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def weighted_bytes(raw_bytes: Column, rate: Column) -> Column:
    """Response size times the domain's traffic factor, exact: decimal(30,9)."""
    return (raw_bytes.cast("decimal(20,3)")
            * F.coalesce(rate, F.lit(1)).cast("decimal(9,6)"))


def five_minute_bucket(ts: Column) -> Column:
    """Floor a zone-less timestamp to its five-minute bucket."""
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
        minute - minute % 5, F.lit(0))


def traffic_mark(domestic: Column, scheme: Column,
                 rules: Rules = DEFAULT_RULES) -> Column:
    """13/14 domestic HTTP/HTTPS, 23/24 overseas HTTP/HTTPS (edge location)."""
    region = F.when(domestic, F.lit(10)).otherwise(F.lit(20))
    secure = F.when(F.lower(scheme) == rules.secure_scheme, F.lit(4)).otherwise(F.lit(3))
    return (region + secure).cast("int")


def cache_hit(cache_status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the cache field names a hit (case-sensitive)."""
    cond = F.lit(False)
    for marker in rules.hit_markers:
        cond = cond | cache_status.contains(marker)
    return F.coalesce(cond, F.lit(False))


def url_extension(url: Column) -> Column:
    """Text after the last dot of the path part, '' if the dot is first or absent.

    The path part ends at the first '?' or '#'; a dot inside a folder counts,
    so 'v1.2/list' gives '2/list'.
    """
    path = F.regexp_extract(url, r"^[^?#]*", 0)
    return F.regexp_extract(path, r"(?s)^.+[.]([^.]*)$", 1)


def is_page(url: Column, ext: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A page extension, or a non-empty dotless path followed by '?' or '#'."""
    return ext.isin(*rules.page_exts) | url.rlike(r"^[^?#][^.?#]*[?#]")


def is_image(ext: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return ext.isin(*rules.image_exts)


def referrer_host(referrer: Column) -> Column:
    """Text after the first run of '/', up to the next '/' or space.

    Empty for '-', for a referrer without '/', and for one with a '-' before
    its first '/' (an app link such as 'android-app://x/').
    """
    return F.regexp_extract(referrer, r"^[^/-]*/+([^/ ]*)", 1)


def site_of(host: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The registrable site: last three labels under a known second-level
    suffix, else the last two.  Trailing dots are ignored."""
    h = F.regexp_replace(host, r"\.+$", "")
    three = F.lit(False)
    for suffix in rules.three_label_suffixes:
        three = three | h.contains(suffix)
    return F.when(three, F.substring_index(h, ".", -3)).otherwise(
        F.substring_index(h, ".", -2))


def crawler_type(referrer: Column, user_agent: Column,
                 rules: Rules = DEFAULT_RULES) -> Column:
    """Known crawler code 1-9, else 0.  Only direct requests (referrer '-')
    with an agent longer than the minimum and not naming the CDN's probes."""
    agent = F.lower(user_agent)
    code = F.lit(0)
    for pos in range(len(rules.crawler_signatures), 0, -1):
        code = F.when(agent.contains(rules.crawler_signatures[pos - 1]),
                      F.lit(pos)).otherwise(code)
    eligible = ((referrer == "-")
                & (F.length(user_agent) > rules.crawler_min_agent_length)
                & ~user_agent.contains(rules.crawler_exclusion))
    return F.when(F.coalesce(eligible, F.lit(False)), code).otherwise(F.lit(0)).cast("int")


def ipv4_number(client_ip: Column) -> Column:
    """Big-endian number of a dotted IPv4 address; null for anything else."""
    parts = F.split(client_ip, r"\.")
    octets = [F.element_at(parts, i).cast("bigint") for i in range(1, 5)]
    valid = client_ip.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
    for o in octets:
        valid = valid & (o <= 255)
    number = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, number).cast("bigint")


def java_string_hash(s: Column) -> Column:
    """32-bit ``String.hashCode`` of a string: h = 31*h + unit over its
    UTF-16 code units, read as a signed int.  Used for the published tables'
    domain and URL ids; not a general-purpose hash."""
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("...."), F.lit(0))
    return F.aggregate(
        F.coalesce(units, F.array().cast("array<string>")), F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(4294967296)),
        lambda h: F.when(h >= 2147483648, h - 4294967296).otherwise(h).cast("int"))
