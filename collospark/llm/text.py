"""Column expressions over whole texts, shared by the text operators.

Everything here is a Spark built-in: a text becomes an array of words, of word
hashes or of shingle hashes inside the row, so no shuffle and no Python is
needed to get from text to features.

Words are lower-cased runs between white space, without sentence punctuation.
They are cut with literal replacements and a one-character split, which run
several times faster than a regular expression over a whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
OTHER_BLANKS = "\n\r\t "
PUNCTUATION = ".,;:!?"


def unused(name: str, columns: list[str]) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A higher-order function evaluates its lambda per element, and with it any
    outer expression the lambda mentions; binding that expression to a lambda
    variable first keeps the work linear.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Lower-case words of a text without punctuation; empty for null or wordless texts."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for blank in OTHER_BLANKS:
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    for mark in PUNCTUATION:
        plain = F.replace(plain, F.lit(mark), F.lit(""))
    return F.array_remove(F.split(plain, " "), "")


def word_hashes(text: Column) -> Column:
    """64-bit hash of every word, in text order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def shingle_at(hashes: Column, start: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hash of the run of ``width`` words that begins at ``start`` in an array of word hashes."""
    return F.xxhash64(*[F.get(hashes, start + F.lit(k)) for k in range(width)])


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``width`` consecutive words, in text order, repeats included.

    Empty for texts of fewer than ``width`` words.
    """
    def runs(h: Column) -> Column:
        count = F.greatest(F.size(h) - F.lit(width - 1), F.lit(0))
        return F.transform(F.slice(h, F.lit(1), count),
                           lambda first, i: F.xxhash64(first, *[F.get(h, i + F.lit(k)) for k in range(1, width)]))

    return let(word_hashes(text), runs)
