"""Token lists and thresholds that define the reported numbers.

They are plain data so a deployment can override them; the defaults are the
values the published reports were built with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Request method of cache-clear (purge-by-URL) traffic, never a request.
    cache_clear_method: str = "HTCP_CLR"
    # User agent of purge requests; dropped unless the referrer is "-".
    purge_agent: str = "PowerPurge"
    # Substrings of the cache field that mean the edge served from cache.
    hit_markers: tuple[str, ...] = ("HIT", "UNMODIFIED")
    # Extensions that make a request a page view.
    page_exts: tuple[str, ...] = (
        "htm", "html", "xhtml", "asp", "aspx", "php", "jsp", "shtml")
    # Extensions that make a request an image request (case-sensitive).
    image_exts: tuple[str, ...] = (
        "jpg", "png", "gif", "bmp", "tiff", "psd", "ai", "exif", "pcx")
    # Second-level suffixes under which a site is named by three labels.
    three_label_suffixes: tuple[str, ...] = (
        ".com.cn", ".net.cn", ".org.cn", ".gov.cn", ".edu.cn")
    # Crawler signatures in the lower-cased agent, in match order; the
    # position plus one is the crawler type code.
    crawler_signatures: tuple[str, ...] = (
        "baiduspider", "googlebot", "slurp", "sogou", "yodaobot",
        "youdaobot", "qihoobot", "sosospider", "bingbot")
    # An agent naming the CDN's own probes is never a crawler.
    crawler_exclusion: str = "PowerCDN"
    # Agents of this length or shorter are never crawlers.
    crawler_min_agent_length: int = 12
    # Weighted response size above which a request is a large download.
    large_download_bytes: int = 1048576
    # Scheme (lower-cased, colon included) of encrypted traffic.
    secure_scheme: str = "https:"


DEFAULT_RULES = Rules()
