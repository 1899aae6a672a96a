"""Column expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]*|fbclid|gclid|msclkid|ref)(=|$)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if absent."""
    return lower_ascii(_extract_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. Empty if the URL is null or lacks `://`."""
    return _extract_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, `www.`, trailing dot or slash, fragment and
    tracking parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?\z", "")
    path = rtrim(extract_path(url), lit("/"))
    raw_params = split(_extract_part(url, 3), "&")
    params = sort_array(
        F.filter(
            raw_params,
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    query = nullif(array_join(params, "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most `max_labels` labels."""
    num_labels = least(size(split(host, r"\.")), lit(max(max_labels, 1)))
    return transform(
        sequence(lit(1), num_labels),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )


def lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
