"""Extract titles and plain text from Markdown and HTML documents.

A regex that scans for a closing delimiter takes quadratic time on a page with many unclosed tags.
To avoid this, each pattern is applied only where its closing delimiter is known to follow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, as_column, let
from modelkeel.functions.text import strip

HIDDEN_ELEMENTS = ("head", "script", "style")

_TITLE_PATTERN = r"(?is)\A(?>.*?<title(?=[\s>]))[^>]*+>(.*?)</title\s*>"
_HIDDEN_TAG_PATTERN = "|".join(HIDDEN_ELEMENTS)
_HIDDEN_ELEMENT_PATTERN = rf"(?is)<({_HIDDEN_TAG_PATTERN})(?:\s[^>]*+)?>.*?</\1\s*>"
# Matches only text, other tags and closed hidden elements. Fails fast at the first unclosed one.
_ALL_HIDDEN_CLOSED_PATTERN = rf"(?i)\A(?:[^<]+|<(?!(?:{_HIDDEN_TAG_PATTERN})[\s>])|{_HIDDEN_ELEMENT_PATTERN})*+\z"
# A control character temporarily marks unclosed tags; occurrences in the input are escaped first.
_ESCAPE = "\x01"
_ESCAPED = "\x01a"
_UNCLOSED = "\x01b"


def document_title(path: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the first Markdown H1 heading or the HTML title, falling back to the file name."""
    path = as_column(path)
    heading = F.regexp_extract(text, r"(?:^|\n)# ([^\n]*)", 1)
    html_title = F.regexp_extract(text, _TITLE_PATTERN, 1)
    title = F.when(path.endswith(".md"), heading).when(
        path.endswith(".html"), html_title
    )
    return F.coalesce(
        F.nullif(strip(title), F.lit("")), F.substring_index(path, "/", -1)
    )


def document_text(path: ColumnOrName, text: ColumnOrName) -> Column:
    """Extract visible text from HTML without decoding entities. Other formats pass through."""
    visible_text = let(_strip_hidden_elements(text), _strip_tags)
    return F.when(as_column(path).endswith(".html"), visible_text).otherwise(
        as_column(text)
    )


def _strip_hidden_elements(html: ColumnOrName) -> Column:
    """Remove hidden elements, running the extra marking passes only if one is unclosed."""
    visible_html = F.when(
        as_column(html).rlike(_ALL_HIDDEN_CLOSED_PATTERN),
        F.regexp_replace(html, _HIDDEN_ELEMENT_PATTERN, ""),
    )
    return visible_html.otherwise(_sparing_unclosed_elements(html))


def _sparing_unclosed_elements(html: ColumnOrName) -> Column:
    marked_html = F.replace(html, F.lit(_ESCAPE), F.lit(_ESCAPED))
    for tag in HIDDEN_ELEMENTS:
        closed_prefix_pattern = rf"\A(?>(?:.*>(?=[^>]*</{tag}\s*>))?)"
        next_opening_pattern = (
            rf"(?is)(?:{closed_prefix_pattern}|\G(?!\A)).*?(?:<(?={tag}[\s>])|\z)"
        )
        marked_html = F.regexp_replace(
            marked_html, next_opening_pattern, f"$0{_UNCLOSED}"
        )
    visible_html = F.replace(
        F.regexp_replace(marked_html, _HIDDEN_ELEMENT_PATTERN, ""), F.lit(_UNCLOSED)
    )
    return F.replace(visible_html, F.lit(_ESCAPED), F.lit(_ESCAPE))


def _strip_tags(html: Column) -> Column:
    suffix = F.substring_index(html, ">", -1)
    closed_prefix = F.left(html, F.length(html) - F.length(suffix))
    return F.concat(F.regexp_replace(closed_prefix, "<[^>]*>", " "), suffix)
