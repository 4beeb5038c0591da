"""Text taken from crawled HTML pages."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# First <title> element (any case, optional attributes); its raw text, line breaks kept.
TITLE_PATTERN = r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>"
HAS_TITLE_PATTERN = r"(?is)<title(?:\s[^>]*)?>.*?</title\s*>"


@pandas_udf(T.StringType())
def unescape_html(text: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric), Arrow-batched."""
    return text.map(lambda t: None if t is None else html.unescape(t))


def title_text(html_col: str | Column) -> Column:
    """Decoded text of the first title element; NULL when the page has none."""
    c = F.col(html_col) if isinstance(html_col, str) else html_col
    raw = F.regexp_extract(c, TITLE_PATTERN, 1)
    has = c.rlike(HAS_TITLE_PATTERN)
    decoded = F.when(raw.contains("&"), unescape_html(raw)).otherwise(raw)
    return F.when(has, decoded)


def common_name(html_col: str | Column, status_col: str | Column) -> Column:
    """The title cut before the first ' (' (the scientific name); '' for a failed or untitled page."""
    s = F.col(status_col) if isinstance(status_col, str) else status_col
    t = title_text(html_col)
    return F.when((s == 200) & t.isNotNull(), F.substring_index(t, " (", 1)).otherwise(F.lit(""))
