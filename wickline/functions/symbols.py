"""Ticker symbol normalisation and universe eligibility rules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    regexp_replace,
    substring,
    translate,
    upper,
    when,
)

# Suffixes that mark warrants, rights, preferred shares and bankrupt issuers on symbols of five or more characters.
EXCLUDED_SUFFIXES = ("W", "R", "P", "Q")
MAX_BASE_SYMBOL_LENGTH = 4
# A valid ticker has one to six uppercase letters, digits or hyphens.
TICKER_PATTERN = r"\A[A-Z0-9-]{1,6}\z"

_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def normalize_symbol(raw: Column | str) -> Column:
    """Trim Unicode whitespace, convert to uppercase and hyphenate share classes (`brk.b` becomes `BRK-B`)."""
    return translate(upper(regexp_replace(raw, _TRIM_PATTERN, "")), ".", "-")


def has_excluded_suffix(symbol: Column) -> Column:
    """Check whether a normalised symbol's suffix marks it as something other than common stock."""
    return (length(symbol) > MAX_BASE_SYMBOL_LENGTH) & substring(symbol, -1, 1).isin(
        *EXCLUDED_SUFFIXES
    )


def classify_symbol(symbol: Column) -> Column:
    """Return the first rule that a normalised symbol fails (`suffix` or `pattern`), or `kept` if it passes both."""
    return (
        when(has_excluded_suffix(symbol), "suffix")
        .when(symbol.rlike(TICKER_PATTERN), "kept")
        .otherwise("pattern")
    )
