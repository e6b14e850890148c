"""Quality rules: a table of thresholds, compiled into one projection over each document's text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be at by this are or an "
    "der die das und ist in zu den von mit ein eine nicht auf im "
    "le la les de des et est un une en du que qui dans pour "
    "el los las y es una en por con para del se no lo"
)


class Rule(NamedTuple):
    """A document passes if ``low <= metric <= high``."""

    name: str
    metric: str
    low: float = float("-inf")
    high: float = float("inf")


#: Metrics are SQL over the counts that ``measure`` returns.
RULES = (
    Rule("word length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("repeated lines", "n_dup_lines / n_text_lines", high=0.5),
    Rule("stop words", "n_stop_words / n_words", low=0.01),
)


def _repeated(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more."""

    def count(grams: Column) -> Column:
        near = lambda x, i, step: F.coalesce(F.get(grams, i + step)["gram"] == x["gram"], F.lit(False))
        twice = F.filter(grams, lambda x, i: near(x, i, 1) | F.when(i > 0, near(x, i, -1)).otherwise(False))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        add = lambda seen, at: F.struct(
            (seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n"), (at + 3).alias("end"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["at"])), start, add, lambda seen: seen["n"])

    def windows(w: Column, with_position: bool) -> Column:
        gram = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        one = (lambda i: F.struct(gram(i).alias("gram"), i.alias("at"))) if with_position else gram
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), one)

    # array(x) hands x to the inner function once, not once for each element.
    let = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    none = F.lit(0).cast("long")
    any_twice = lambda w: let(windows(w, False), lambda g: F.size(F.array_distinct(g)) < F.size(g))
    return let(words, lambda w: F.when(F.size(w) < 4, none).when(
        any_twice(w), let(F.sort_array(windows(w, True)), count)).otherwise(none))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each document: ``doc_id``, words, their characters, symbols, lines, repeats and stop words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.trim(x, F.lit(BLANKS)) != "")
    staged = docs.select("doc_id", text.alias("_text"), lines.alias("_lines"),
                         F.array_remove(F.split(text, "[ \\x09-\\x0D]+"), "").alias("_words"))
    long = lambda c, name: c.cast("long").alias(name)
    stop = sorted(set(STOP_WORDS.split()))
    return staged.select(
        "doc_id",
        long(F.size("_words"), "n_words"),
        long(F.length(F.translate("_text", BLANKS, "")), "word_chars"),
        long(F.length("_text") - F.length(F.translate("_text", SYMBOLS, "")), "n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines")), "n_dup_lines"),
        long(_repeated(F.col("_words")), "n_repeat_words"),
        long(F.size("_lines"), "n_text_lines"),
        long(F.size(F.filter("_words", lambda w: F.lower(w).isin(stop))), "n_stop_words"),
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
          max_repeated: int = 50) -> DataFrame:
    """``measure`` with ``base_failed``, ``failed_rules`` (names) and ``kept``, one row per document.

    A document fails outright with fewer than ``min_words`` words or with more than ``max_repeated`` percent
    of its words in repeated windows. An undefined ratio (no words) breaks no rule; a null text has no words.
    """
    failed = F.array_compact(F.array(*[
        F.when(~F.expr(r.metric).between(r.low, r.high), F.lit(r.name)) for r in rules]))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        measure(docs).withColumn("base_failed", base)
        .withColumn("failed_rules", F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
