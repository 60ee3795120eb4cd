"""Ticker symbol normalization for ingestion, staging and watchlists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SYMBOL_LENGTH = 10

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_raw_symbol(symbol: Column | str) -> Column:
    """Uppercase a symbol without trimming. The collation stops a Turkish JVM locale mapping `i` to a dotted capital."""
    return F.upper(F.collate(symbol, "UNICODE")).cast("string")


def normalize_staged_symbol(symbol: Column | str) -> Column:
    """Uppercase a symbol and trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return normalize_raw_symbol(F.trim(symbol))


def normalize_watchlist_symbol(symbol: Column | str) -> Column:
    """Uppercase a symbol and trim all leading and trailing Unicode whitespace."""
    return normalize_raw_symbol(F.btrim(symbol, F.lit(WHITE_SPACE)))
