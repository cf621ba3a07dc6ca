"""Shop country suffix from a page URL, as a native Spark expression.

The suffix is the text after the last dot of the URL's authority (host and
port), so ``https://a.example.fr:8443/`` gives ``fr:8443`` and
``http://192.0.2.7/`` gives ``7``.  Rules:

* NULL or empty URL -> NULL.
* Leading blanks and C0 control characters are ignored, as are tabs and line
  breaks anywhere in the URL.
* The authority exists only after a leading ``//`` or ``scheme://``;
  otherwise it is empty and so is the suffix.
* An authority holding ``[`` or ``]`` is NULL unless the brackets enclose a
  valid IPv6 address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme (a letter, then letters, digits, '+', '-' or '.'), then
# '//' and the authority up to the first '/', '?' or '#'.
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
LEADING_BLANKS_PATTERN = r"^[\x00-\x20]+"

_H = "[0-9A-Fa-f]{1,4}"
_V4 = r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# Textual IPv6 forms (RFC 4291 section 2.2), including an IPv4 tail.
IPV6_PATTERN = "(?:" + "|".join(
    [
        f"(?:{_H}:){{7}}{_H}",
        f"(?:{_H}:){{1,7}}:",
        f"(?:{_H}:){{1,6}}:{_H}",
        f"(?:{_H}:){{1,5}}(?::{_H}){{1,2}}",
        f"(?:{_H}:){{1,4}}(?::{_H}){{1,3}}",
        f"(?:{_H}:){{1,3}}(?::{_H}){{1,4}}",
        f"(?:{_H}:){{1,2}}(?::{_H}){{1,5}}",
        f"{_H}:(?::{_H}){{1,6}}",
        f":(?:(?::{_H}){{1,7}}|:)",
        f"(?:{_H}:){{6}}{_V4}",
        f"::(?:{_H}:){{0,5}}{_V4}",
        # Groups before and after the gap make five at most.
        *[f"(?:{_H}:){{{n}}}:(?:{_H}:){{0,{5 - n}}}{_V4}" for n in range(1, 6)],
    ]
) + ")"
# Optional user info, a bracketed IPv6 host, then an optional ':port'.
BRACKETED_HOST_PATTERN = rf"^(?:[^\[\]]*@)?\[{IPV6_PATTERN}\](?::[^@\[\]]*)?$"


def url_authority(url: Column) -> Column:
    """The authority of ``url`` ('' when the URL has none)."""
    stripped = F.regexp_replace(F.translate(url, "\t\n\r", ""), LEADING_BLANKS_PATTERN, "")
    return F.regexp_extract(stripped, AUTHORITY_PATTERN, 1)


def valid_authority(url: Column, authority: Column | None = None) -> Column:
    """The authority of ``url``, NULL if it holds brackets that enclose no IPv6 address."""
    if authority is None:
        authority = url_authority(url)
    has_bracket = authority.contains("[") | authority.contains("]")
    return F.when(~has_bracket | authority.rlike(BRACKETED_HOST_PATTERN), authority)


def country_suffix(url: Column, authority: Column | None = None) -> Column:
    """Text after the last '.' of the URL's authority; see the module rules.

    Pass ``authority`` when it is already a column of its own (see
    ``gemlytics.operators.enrich``): the rule reads it several times, and a
    separate column is computed once.
    """
    if authority is None:
        authority = url_authority(url)
    return F.when(url != "", F.substring_index(valid_authority(url, authority), ".", -1))


def url_host(url: Column) -> Column:
    """Lower-cased host of ``url``'s authority: user info and port removed, IPv6
    brackets dropped.  NULL when there is no host (or the brackets are invalid)."""
    authority = url_authority(url)
    after_user = F.regexp_replace(authority, r"^.*@", "")
    bracketed = F.regexp_extract(after_user, r"^\[([^\]]*)\]", 1)
    plain = F.split_part(after_user, F.lit(":"), F.lit(1))
    host = F.lower(F.when(after_user.startswith("["), bracketed).otherwise(plain))
    has_bracket = authority.contains("[") | authority.contains("]")
    invalid = has_bracket & ~authority.rlike(BRACKETED_HOST_PATTERN)
    return F.when(url.isNull() | invalid | (host == ""), F.lit(None).cast("string")).otherwise(host)
