"""Judging texts by measured ratios, as one Spark projection.

``measure`` adds counts of a text's words, characters, symbols, stop words and
repeated parts; ``THRESHOLDS`` bounds ratios of them; ``compile_rules`` turns that
table into a single boolean column. All of it runs inside the scan: no shuffle,
no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.llm.text import let

#: White space that separates words, besides the plain space.
BLANKS = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "as", "be", "on", "by",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "des", "im", "für", "ein", "eine", "nicht", "auf",
              "le", "la", "les", "de", "et", "des", "est", "un", "une", "du", "que", "dans", "pour", "par", "sur", "en",
              "el", "los", "las", "y", "del", "se", "con", "no", "una", "su", "al", "lo", "es", "por"]

#: Ratio, smallest and largest value allowed (None: no bound).
THRESHOLDS = [
    ("word_chars / n_words", 2.0, 15.0),
    ("n_symbols / n_words", None, 0.1),
    ("n_stop_words / n_words", 0.02, None),
    ("n_dup_lines / n_lines", None, 0.5),
]


def repeated_words(windows: Column, bits: Column) -> Column:
    """Words inside word windows found twice or more, from the window hashes of a text in order.

    Texts without a repeated window, most of them, are done after one pass
    through a hash set. For the others, hash and position are packed into one
    long and sorted, so that equal windows become neighbours.
    """
    limit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)

    def covered(packed: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(other), bits) == 0, F.lit(False))

        twice = F.filter(packed, lambda x, i: same(x, F.get(packed, i - 1)) | same(x, F.get(packed, i + 1)))
        positions = F.transform(twice, lambda x: x.bitwiseAND(limit - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(
            positions, lambda p: F.array(*[p + F.lit(k).cast("bigint") for k in range(REPEAT_WORDS)])))))

    packed = F.sort_array(F.transform(windows, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(packed, covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus its counts; all are 0 for null and blank texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``n_stop_words`` and ``n_repeat_words`` (words inside three-word windows that
    occur twice or more, first occurrences included). Windows are compared by as
    many hash bits as the positions of a text leave free, 49 for 20,000 words.
    """
    kept = [c for c in docs.columns if c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    plain = body
    for blank in BLANKS:
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" " + BLANKS)) != "")
    symbols = F.regexp_count(body, F.lit(f"[{SYMBOLS}]"))
    rows = docs.select(*kept, F.array_remove(F.split(plain, " "), "").alias("_words"), lines.alias("_lines"),
                       F.length(F.replace(plain, F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
                       symbols.cast("bigint").alias("n_symbols"))
    words = F.col("_words")
    bits = F.coalesce(F.length(F.bin(F.size(words))), F.lit(1)).alias("_bits")
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - F.lit(REPEAT_WORDS - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, *[F.get(words, i + F.lit(k)) for k in range(1, REPEAT_WORDS)]))
    stop = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
    rows = rows.select(*kept, "word_chars", "n_symbols", F.size(words).cast("bigint").alias("n_words"),
                       F.size("_lines").cast("bigint").alias("n_lines"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                       stop.cast("bigint").alias("n_stop_words"), bits, windows.alias("_windows"))
    repeats = repeated_words(F.col("_windows"), F.col("_bits")).cast("bigint")
    return rows.withColumn("n_repeat_words", repeats).drop("_windows", "_bits")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]


def compile_rules(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """True where every ratio lies within its bounds; an undefined ratio fails its rule."""
    verdict = F.lit(True)
    for ratio, low, high in thresholds:
        over, under = ratio.split(" / ")
        value = F.try_divide(F.col(over), F.col(under))
        if low is not None:
            verdict = verdict & F.coalesce(value >= low, F.lit(False))
        if high is not None:
            verdict = verdict & F.coalesce(value <= high, F.lit(False))
    return verdict


def judge_quality(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS,
                  text: str = "text") -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, null and empty
    ones included, and texts of which more than ``MAX_REPEAT_PERCENT`` percent of the
    words are repeats. ``kept`` is true for the others that meet ``thresholds``.
    Every row stays; columns of ``docs`` named like the new ones are replaced.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measure(docs, text).withColumn("base_failed", failed).withColumn("kept", ~failed & compile_rules(thresholds))
