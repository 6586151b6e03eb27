"""Column expressions that build URL sort keys and tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions import as_column

# Capture groups: host, port, and path with query string.
_URL_PATTERN = r"^(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::(\d*))?([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, or an empty string if there is none."""
    return F.lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path and query string without the fragment, always with a leading slash."""
    return F.regexp_replace(_extract_url_part(url, 3), "^/?", "/")


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key with the host reversed, so a site and its subdomains sort together.

    `https://www.Example.com/a?b#c` becomes `com,example)/a?b`. The scheme, user info, fragment, a
    leading `www.` and the ports 80 and 443 are dropped, and spaces and control characters become
    `%20`. A null URL is treated as an empty string.
    """
    port = _extract_url_part(url, 2)
    port_suffix = F.when(port.isin("", "80", "443"), "").otherwise(
        F.concat(F.lit(":"), port)
    )
    key = F.concat(reversed_host(url), port_suffix, F.lit(")"), extract_path(url))
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def reversed_host(url: Column | str) -> Column:
    labels = F.split(F.regexp_replace(extract_host(url), r"^www\.", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(
        F.trim(F.coalesce(as_column(url), F.lit(""))), _URL_PATTERN, group
    )
