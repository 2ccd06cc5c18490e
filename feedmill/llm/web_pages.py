"""Column expressions for parsing web page HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

# HTML comments and boilerplate elements. Unclosed ones match to the end of the document.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w{1,32};"
_LANGUAGE_CODE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
# The last two labels, or three under a country-code second-level domain such as co.uk.
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?$"
)


def extract_main_text(html: Column) -> Column:
    """Extract a page's text, stripping markup, scripts, navigation and footers."""
    return regexp_replace(
        regexp_replace(html, _BOILERPLATE_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the page's declared language code without the region, or null if there is none."""
    matches = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    return lower(coalesce(*matches))


def parse_host_parts(url: Column) -> dict[str, Column]:
    """Parse ``suffix``, ``domain`` and ``host`` from a URL or hostname. Missing parts are empty."""
    host = regexp_extract(lower(trim(coalesce(url, lit("")))), _HOST_PATTERN, 1)
    return {
        "suffix": regexp_extract(host, r"\.([^.]+)$", 1),
        "domain": regexp_extract(host, _DOMAIN_PATTERN, 0),
        "host": host,
    }
