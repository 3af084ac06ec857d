"""Column expressions for request URLs: paths, directories, page detection and search terms."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    try_url_decode,
)

from hitboard.functions.text import ascii_lower, drop_last_chars

# Delimiters that end the path in a request target: a query string, a fragment, or a leftover protocol.
PATH_TERMINATORS = ("?", "#", " HTTP/")


def url_path(url: Column) -> Column:
    """Strip the query string, fragment and trailing protocol from a URL."""
    for terminator in PATH_TERMINATORS:
        url = substring_index(url, terminator, 1)
    return url


def normalized_path(url: Column) -> Column:
    """Return a canonical path, ignoring ASCII case, surrounding spaces, extra slashes, query and ``index.html``."""
    path = regexp_replace(ascii_lower(trim(url_path(url))), "//+", "/")
    path = regexp_replace(path, r"/(?:index\.html)?\z", "")
    return coalesce(nullif(path, lit("")), lit("/"))


def url_directory(url: Column) -> Column:
    """Return the URL path up to and including its last slash."""
    path = url_path(url)
    return drop_last_chars(path, length(substring_index(path, "/", -1)))


def is_page(url: Column) -> Column:
    """Return whether a URL points to a page rather than an image, a stylesheet or a download."""
    return url.endswith("/") | url.endswith(".html")


def search_term(url: Column, parameter: str) -> Column:
    """Extract and decode a query parameter, lowercasing ASCII and collapsing whitespace; empty if absent.

    A value with invalid percent-encoding is left undecoded.
    """
    raw_value = regexp_extract(
        substring_index(url, " HTTP/", 1),
        rf"^[^#]*?[?&]{re.escape(parameter)}=([^&#]*)",
        1,
    )
    return trim(
        regexp_replace(
            ascii_lower(coalesce(try_url_decode(raw_value), raw_value)), r"\s+", " "
        )
    )
