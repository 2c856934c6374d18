"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def surt_key(url: Column) -> Column:
    """Build a SURT key, which sorts URLs by site: ``http://www.example.org/a?b`` becomes ``org,example,www)/a?b``.

    The scheme, user info, port and fragment are dropped. An empty path becomes ``/``, and spaces and control
    characters become ``%20``.
    """
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    key = F.concat(
        reverse_host(extract_host(url)), F.lit(")"), path, _extract_url_part(url, 3)
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def reverse_host(host: Column) -> Column:
    """Strip the user info and port from a host, then reverse its labels and join them with commas."""
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*$", "")
    return F.array_join(F.reverse(F.split(hostname, r"\.")), ",")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)
