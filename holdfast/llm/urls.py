"""Column expressions for parsing URLs. None of them raises on a malformed or null URL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|gclid|fbclid)=|^$"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the text between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, fragment, dot segments and tracking parameters.

    Returns null for a URL without a host.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = concat(acc, array(segment))
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    path = extract_path(url)
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    path = (
        when(path == "", "/").when(path.contains("/."), resolved_path).otherwise(path)
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: ~p.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(parameters, "&"), lit(""))
    return when(
        extract_host(url) != "", concat_ws("?", concat(extract_host(url), path), query)
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against the page URL `base` and return an absolute URL."""
    scheme = regexp_extract(base, r"^([^:/?#]*:)//", 1)
    origin = concat(scheme, lit("//"), extract_host(base))
    directory = concat(regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), lit("/"))
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .when(link.startswith("#"), base)
        .otherwise(concat(origin, directory, link))
    )
