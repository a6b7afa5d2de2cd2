"""Column expressions for parsing URLs and HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_NON_CONTENT_PATTERN = r"(?is)<(?:(script|style|nav)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*>)|&#?\w+;"
# In priority order: the root element's `lang` attribute, then a Content-Language meta tag.
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# Second-level public suffixes under country-code TLDs, as in `example.co.uk`.
_SECOND_LEVEL_SUFFIX_PATTERN = (
    r"\.(?:ac|co|com|edu|go|gob|gouv|gov|gv|ne|net|or|org)\.[a-z]{2}\z"
)
_NUMERIC_HOST_PATTERN = r"\A(?:[0-9.]+|\[.*)\z"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host after the first `://`, up to `/`, `?` or `#`; empty without `://`."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def host_name(url: Column | str) -> Column:
    """Return the `url_host` without user info, port or trailing dot."""
    return regexp_replace(
        substring_index(url_host(url), "@", -1), r"\.?(?::[0-9]*)?\z", ""
    )


def registered_domain(host: Column) -> Column:
    """Extract the registered domain from a hostname. IP addresses are returned unchanged."""
    return (
        when(host.rlike(_NUMERIC_HOST_PATTERN), host)
        .when(host.rlike(_SECOND_LEVEL_SUFFIX_PATTERN), substring_index(host, ".", -3))
        .otherwise(substring_index(host, ".", -2))
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty without `://`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def visible_text(html: Column | str) -> Column:
    """Strip tags, entities, comments, scripts, styles and navigation from HTML."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the primary language declared in the HTML, such as `en` for `en-GB`; null if absent."""
    candidates = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return lower(coalesce(*candidates))
