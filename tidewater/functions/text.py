"""String rules: trimming, code decoding, key matching and standardisation.

Only the space character U+0020 counts as a space here; tabs and other
whitespace are data. Spark's ``trim``/``ltrim``/``rtrim`` remove exactly that
character, which is why they are used throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces; NULL stays NULL."""
    return F.trim(_col(c))


def code(c: Column | str) -> Column:
    """Normalised form of a short code: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def match_key(c: Column | str) -> Column:
    """Join form of a business key: upper-cased, trailing spaces removed.

    Source systems compare keys ignoring letter case and trailing spaces, while
    leading spaces are significant. Joining, grouping and ordering on this
    expression reproduces that, and the original value is kept for output.
    """
    return F.upper(F.rtrim(_col(c)))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Translate a code into its label.

    The code is compared after :func:`code` normalisation; unknown codes, empty
    strings and NULL give ``default``.
    """
    normal = code(c)
    out = None
    for key, label in mapping.items():
        cond = normal == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def standardize(
    c: Column | str,
    synonyms: Mapping[str, Iterable[str]],
    blank: str = "n/a",
    trim_rest: bool = False,
) -> Column:
    """Map synonyms onto one standard value.

    ``synonyms`` maps each standard value to the normalised spellings that mean
    it. NULL, empty and all-space values become ``blank``. Any other value is
    passed through, trimmed of spaces when ``trim_rest`` is set and exactly as
    given otherwise.
    """
    c = _col(c)
    normal = code(c)
    out = F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(blank))
    for value, spellings in synonyms.items():
        out = out.when(normal.isin([F.lit(s) for s in spellings]), F.lit(value))
    return out.otherwise(F.trim(c) if trim_rest else c)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` compared in any letter case.

    A value that does not start with the prefix, for instance because of a
    leading space, is returned unchanged.
    """
    c = _col(c)
    n = len(prefix)
    starts = F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper())
    return F.when(starts, F.substr(c, F.lit(n + 1))).otherwise(c)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def split_key(c: Column | str, width: int = 5, rest_from: int = 7) -> tuple[Column, Column]:
    """Split a composite product key into (category id, product number).

    The key is trimmed of spaces; its first ``width`` characters with each
    ``-`` turned into ``_`` are the category id, and the characters from
    position ``rest_from`` on are the product number (empty if shorter).
    """
    k = F.trim(_col(c))
    category = F.translate(F.substring(k, 1, width), "-", "_")
    number = F.substr(k, F.lit(rest_from))
    return category, number


def prefer(primary: Column | str, fallback: Column | str, unknown: str = "n/a") -> Column:
    """Source precedence: ``primary`` unless it is ``unknown`` and ``fallback`` is known.

    The fallback counts as known when it is neither NULL nor ``unknown`` in any
    letter case, with or without trailing spaces.
    """
    p, f = _col(primary), _col(fallback)
    usable = f.isNotNull() & (match_key(f) != F.lit(unknown.upper()))
    return F.when((p == F.lit(unknown)) & usable, f).otherwise(p)
