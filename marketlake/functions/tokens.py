"""Ticker tokens in headlines.

A token is a maximal run of ASCII letters.  A headline mentions a symbol when one of
its tokens equals the symbol exactly (case-sensitive), so ``AAPL's`` mentions AAPL,
``Meta`` does not mention META and ``BRK.B`` can never be mentioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case words that look like symbols but are not tagged (45 words).
TAG_STOPWORDS = (
    "A AI AN AND ARE AS AT BE BUT BY CEO CFO COO CPI DO ETF EU FED FOR GDP GO HAS HE IF IN "
    "IPO IS IT ME MY NO NOT OF ON OR PC SO THE TO TV UK UP US WAS WE"
).split()

_TOKEN = r"[A-Za-z]+"
_TAG_SHAPE = r"^[A-Z]{1,5}$"


def title_tokens(title: Column) -> Column:
    """All ASCII-letter tokens of a title, in order (repeats kept)."""
    return F.regexp_extract_all(title, F.lit(_TOKEN), 0)


def ticker_tags(title: Column, primary: Column) -> Column:
    """Primary symbol first, then each new 1-5 letter upper-case token that is no stopword.

    The primary symbol is exempt from all checks.  Tags are not checked against any
    symbol list, so ``S&P`` gives S and P and ``I'm`` gives I.
    """
    stop = F.array(*[F.lit(w) for w in TAG_STOPWORDS])
    candidates = F.filter(
        F.coalesce(title_tokens(title), F.array().cast("array<string>")),
        lambda t: t.rlike(_TAG_SHAPE) & ~F.array_contains(stop, t),
    )
    return F.array_distinct(F.concat(F.array(primary), candidates))
