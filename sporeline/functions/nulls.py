"""Spreadsheet-style null tokens and their mapping to SQL NULL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values a spreadsheet-style reader treats as missing (case-sensitive, untrimmed):
# the empty string, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN, -nan, 1.#IND,
# 1.#QNAN, <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def null_if_token(col: str | Column, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL when the value equals one of the tokens exactly, else the value unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def map_null_tokens(df: DataFrame, columns: Sequence[str],
                    tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Replace null tokens by NULL in the given columns; other columns pass through."""
    tokens = list(tokens)
    return df.withColumns({c: null_if_token(c, tokens) for c in columns})


def tokens_sql_list(tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> str:
    """The tokens as a SQL literal list, for SQL text that checks the same rule."""
    return ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
