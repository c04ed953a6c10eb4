"""HTML parsing for the portal's customer listing. Assumes that tables are not nested."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ardoise.functions.text import collapse_whitespace

# HTML entities emitted by the portal. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}

# Matches one token inside a tag. A quoted attribute value is a single token and may contain ">".
_TAG_CONTENT_PATTERN = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|[^>=\s]+|\s+|=)"""


def _start_tag_pattern(tag: str, *classes: str) -> str:
    class_lookaheads = "".join(
        rf"""(?={_TAG_CONTENT_PATTERN}*?\s+class\s*=\s*["'](?:[^"']*\s)?{css_class}["'\s])"""
        for css_class in classes
    )
    return rf"<(?i:{tag})(?=[\s>]){class_lookaheads}{_TAG_CONTENT_PATTERN}*+>"


def _element_pattern(tag: str, *classes: str) -> str:
    # Skipping from one "<" to the next is several times faster than a lazy ".*?".
    end_tag = rf"/(?i:{tag})\s*>"
    return rf"{_start_tag_pattern(tag, *classes)}([^<]*+(?:<(?!{end_tag})[^<]*+)*+)<{end_tag}"


def has_element(html: Column, tag: str, *classes: str) -> Column:
    """Check whether the HTML contains an element with this tag and all the given CSS classes."""
    return html.rlike(_start_tag_pattern(tag, *classes))


def extract_first_element(html: Column, tag: str, *classes: str) -> Column:
    """Extract the inner HTML of the first matching element; empty string if there is none."""
    return F.regexp_extract(html, _element_pattern(tag, *classes), 1)


def extract_all_elements(html: Column, tag: str) -> Column:
    """Extract the inner HTML of all elements with this tag, in document order."""
    return F.regexp_extract_all(html, F.lit(_element_pattern(tag)), 1)


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text by stripping tags, decoding entities and collapsing whitespace."""
    text = F.regexp_replace(html, f"<{_TAG_CONTENT_PATTERN}*+>", "")
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return collapse_whitespace(text)
