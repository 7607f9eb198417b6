"""Turning anchor hrefs into page names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A relative link to a page: starts with '.', ends with '.html'; the page name
# is the text between the last '/' and the final '.html'.
RELATIVE_PAGE_LINK = r"(?s)^\..*/([^/]*)\.html\z"


def decode_href(href: Column) -> Column:
    """Form-decode an href ('+' is a space, %XX escapes, UTF-8); keep the raw text if that fails."""
    return F.coalesce(F.try_url_decode(href), href)


def link_target(decoded: Column) -> Column:
    """The page name a decoded href points to, or null when it is not a page link.

    Empty names and names holding '~' are not pages.
    """
    name = F.regexp_extract(decoded, RELATIVE_PAGE_LINK, 1)
    return F.when((name != "") & ~name.contains("~"), name)
