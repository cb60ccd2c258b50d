"""Column expressions on comment text. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"

# Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space, the en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A publication date as typed: 1-2 digit day and month and a 4-digit year, '/' separated.
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(c: Column | str) -> Column:
    """Pieces of the text split at every single space, after dropping one trailing space.

    Empty text counts 0; consecutive spaces make empty pieces that count; tabs and line
    breaks do not split.
    """
    trimmed = F.regexp_replace(_col(c), r" \z", "")
    return (F.when(trimmed == "", F.lit(0))
            .otherwise(F.size(F.split(trimmed, " ", -1)))
            .cast("int"))


def letter_tokens(c: Column | str) -> Column:
    """Lower-cased maximal letter runs of the text, in order (array<string>)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(LETTER_RUN), 0)


def plural_stem(c: Column | str) -> Column:
    """Plural-stripping stem: 'ies'->'y' (not after e/a), drop 's' of 'es' (not after a/e/o),
    drop a final 's' (not after u or s); otherwise unchanged."""
    w = _col(c)
    n = F.length(w)
    return (F.when(w.endswith("ies") & ~w.endswith("eies") & ~w.endswith("aies"),
                   F.concat(w.substr(F.lit(1), n - 3), F.lit("y")))
            .when(w.endswith("es") & ~w.endswith("aes") & ~w.endswith("ees") & ~w.endswith("oes"),
                  w.substr(F.lit(1), n - 1))
            .when(w.endswith("s") & ~w.endswith("us") & ~w.endswith("ss"),
                  w.substr(F.lit(1), n - 1))
            .otherwise(w))


def publish_date(c: Column | str) -> Column:
    """The calendar date of a day/month/year text; null when not a real date of that form."""
    s = _col(c)
    return F.when(s.rlike(DMY_SHAPE), F.try_to_date(s, "d/M/yyyy"))


def publish_year(c: Column | str) -> Column:
    """Calendar year of a day/month/year text, null when it is not a valid date."""
    return F.year(publish_date(c)).cast("int")


def md5_order_key(seed: int | str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed:key``: a partition-independent pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def count_char(c: Column | str, ch: str) -> Column:
    """Occurrences of one literal character."""
    s = _col(c)
    return (F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))).cast("long")


def count_matching(c: Column | str, char_class: str) -> Column:
    """Number of code points matching a regex character class such as ``[0-9]``."""
    s = _col(c)
    if char_class.startswith("[^"):
        negated = "[" + char_class[2:]
    else:
        negated = "[^" + char_class[1:]
    return F.length(F.regexp_replace(s, negated, "")).cast("long")


def count_extra_whitespace(c: Column | str) -> Column:
    """Whitespace characters directly following another whitespace character."""
    s = _col(c)
    return (F.length(s) - F.length(F.regexp_replace(s, WHITESPACE + "+", " "))).cast("long")
