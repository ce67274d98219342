"""Column expressions for parsing and canonicalising URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    try_url_decode,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)(?<![^&])(utm_[^=&]*|fbclid|gclid|msclkid)(=[^&]*)?(?![^&])"
)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z.

    Return an empty string if the URL is null or lacks ``://``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL lacks ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strip the scheme, user info, leading ``www.``, default port, fragment and tracking parameters.
    Percent-decode the path, drop its empty and ``.`` segments, and sort the query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    decoded = try_url_decode(replace(extract_path(url), lit("+"), lit("%2B")))
    path = regexp_replace(coalesce(decoded, extract_path(url)), r"/\.?(?=/|$)", "")
    parameters = array_remove(
        split(
            regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""), "&"
        ),
        "",
    )
    query = array_join(sort_array(parameters), "&")
    canonical = btrim(concat(host, path, lit("?"), query), lit("?"))
    return when(_extract_url_part(url, 1) != "", canonical)
