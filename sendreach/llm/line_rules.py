"""Line-first cleaning: judge each line, remove what fails, then judge the rest.

All rules are built-in expressions over one row, so a scan needs neither a
shuffle nor Python.  ``let`` names an intermediate value inside an expression;
without it the optimizer may repeat the value's expression for every element.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendreach.llm.text import SPACE, WORD

#: Marks of which one ends nearly every sentence of running text: Latin, Greek and Cyrillic, East Asian,
#: Armenian, Arabic and Urdu, Syriac, Indic, Tibetan, Burmese, Ethiopic and Khmer.  Thai and Lao have none, so their letters count.
SENTENCE_MARKS = (
    r"[.!?:;\x{2026}\x{037E}\x{3002}\x{FF01}\x{FF0E}\x{FF1A}\x{FF1B}\x{FF1F}\x{FF61}"
    r"\x{0589}\x{055C}\x{055E}\x{061B}\x{061F}\x{06D4}\x{0700}-\x{0702}\x{0964}\x{0965}\x{0F0D}\x{0F0E}"
    r"\x{104A}\x{104B}\x{1362}\x{1367}\x{1368}\x{17D4}\x{17D5}\p{IsThai}\p{IsLao}]"
)
#: A word that only separates menu entries.
SEPARATOR = r"^[|\x{00BB}\x{203A}>\x{2022}\x{00B7}/]+$"
#: A word with symbols hung onto it, or with several exclamation or question marks.
CLUTTERED = r"[#*$%&~^=]{2}|[!?]{2}"
#: A word whose symbols only mark a heading or bold text in Markdown.
MARKUP = r"^(?!.*[!?]{2})(?:#{1,6}|(?:\*{2,3})?[^#*$%&~^=!?]+[!?]?(?:\*{2,3})?[.,:;!?]?)$"
#: So many words must be cluttered before a line with letters or digits fails for it.
LEAST_CLUTTERED = 2
#: Symbols that running text seldom holds.
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
)
#: Any character or pair without which a line has neither clutter nor separators.
SUSPECT = r"[#*$%&~^=|\x{00BB}\x{203A}>\x{2022}\x{00B7}/]|[!?]{2}"
#: A line with a boilerplate phrase is removed only up to this many words.
BOILERPLATE_WORDS = 30
#: A line without any sentence mark is running text only up to this many words.
UNMARKED_WORDS = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """Whether a line is no running text by the punctuation, navigation or boilerplate rule.

    Words are only split and counted where a first look at the line finds cause.
    """

    def judged(words: Column) -> Column:
        count = F.size(words)
        cluttered = F.size(F.filter(words, lambda w: w.rlike(CLUTTERED) & ~w.rlike(MARKUP)))
        only_symbols = line.rlike(CLUTTERED) & ~line.rlike(r"[\p{L}\p{N}]")
        separators = F.size(F.filter(words, lambda w: w.rlike(SEPARATOR)))
        return (
            only_symbols
            | ((cluttered >= LEAST_CLUTTERED) & (cluttered * 10 >= count * 3))
            | ((count > UNMARKED_WORDS) & ~line.rlike(SENTENCE_MARKS))
            | ((separators >= 3) & (separators * 5 >= count))
            | ((count <= BOILERPLATE_WORDS) & boilerplate)
        ) & (count > 0)

    boilerplate = let(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(x)) for x in BOILERPLATE]))
    cause = ~line.rlike(SENTENCE_MARKS) | line.rlike(SUSPECT) | boilerplate
    return F.when(cause, let(words_of(line), judged)).otherwise(False)


def repeated_window_words(words: Column, doublings: int) -> Column:
    """How many words lie in windows of 2 ** ``doublings`` words that the array holds twice or more."""
    size = 2**doublings

    def counted(windows: Column) -> Column:
        def covered(s: Column) -> Column:
            same = lambda x, j: F.when(j >= 0, F.get(s, j)["h"] == x["h"]).otherwise(False)
            repeated = F.filter(s, lambda x, j: same(x, j - 1) | F.coalesce(same(x, j + 1), F.lit(False)))
            starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
            new_words = lambda at, i, j: F.least(F.lit(size), F.coalesce(F.get(at, j + 1) - i, F.lit(size)))
            return let(
                starts,
                lambda at: F.aggregate(
                    F.transform(at, lambda i, j: new_words(at, i, j)), F.lit(0), lambda total, x: total + x
                ),
            )

        keyed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        # Sorting is needed only where some window repeats.
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(F.array_sort(keyed), covered)).otherwise(0)

    def widened(hashes: Column, step: int) -> Column:
        """Hashes of runs twice as long, from those of runs of ``step`` words."""
        if step == size:
            return counted(hashes)
        left = F.slice(hashes, F.lit(1), F.size(hashes) - step)
        right = F.slice(hashes, F.lit(1 + step), F.size(hashes) - step)
        return let(F.zip_with(left, right, lambda a, b: F.xxhash64(a, b)), lambda x: widened(x, 2 * step))

    return let(
        words,
        lambda w: F.when(
            F.size(w) > size, let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: widened(h, 1))
        ).otherwise(0),
    )


def judge_documents(docs: DataFrame, doublings: int = 3, most_lost: float = 0.5) -> DataFrame:
    """Measures, cleaned text and verdict for every row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ``cleaned`` (the text without failing lines;
    lines without words stay) and kept.  A document goes when it has under 20
    words, when over 30% of its words lie in repeated windows of 2 **
    ``doublings`` words, or when its failing lines hold more than ``most_lost``
    of its characters.  Null and empty texts have no words and go.  Each
    repeated row is judged alike.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    rows = docs.select(
        "doc_id",
        text.alias("text"),
        let(
            words_of(text),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w, doublings).cast("long").alias("n_repeat_words")),
        ).alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(F.split(text, "\n"), lambda x: ~line_fails(x)), "\n").alias("cleaned"),
    )
    failed = (F.col("words.n_words") < 20) | (100 * F.col("words.n_repeat_words") > 30 * F.col("words.n_words"))
    return rows.select(
        "doc_id",
        "words.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "words.n_repeat_words",
        failed.alias("base_failed"),
        "cleaned",
        (~failed & (F.length("cleaned") >= (1 - most_lost) * F.length("text"))).alias("kept"),
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, cleaned, with all their columns.

    ``text`` loses its failing lines and ``n_chars``, where present, follows.
    """
    rows = judge_documents(docs.select(F.struct(*docs.columns).alias("doc_id"), "text")).where("kept")
    changed = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return rows.select(*[changed.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns])
