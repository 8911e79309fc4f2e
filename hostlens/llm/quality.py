"""Quality rules: a table of thresholds compiled into one projection of Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of the corpus languages.
STOP_WORDS = {
    "en": "the of and to in is that for on with as was at by this be from are it an or not have".split(),
    "fr": "le la les des et un une que qui est dans pour par sur avec au du en de".split(),
    "de": "der die das und in den von zu mit ist im auf ein eine nicht des dem".split(),
    "es": "el la los las que y en un una por con para se es del de no".split(),
}


class Rule(NamedTuple):
    """A document passes if ``least <= measure <= most``; None leaves that side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur at least twice in the text.

    Windows are compared by a 64-bit hash. Only where some are equal are they sorted,
    so that equal ones are neighbours; each repeated window then adds the words that
    the next one does not cover.
    """
    def windows(h: Column) -> Column:
        every = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
        return F.slice(every, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    def repeated(w: Column) -> Column:
        s = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return _with(s, lambda s: F.sort_array(F.filter(F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["at"])), lambda x: x.isNotNull())))

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_with(repeated(w), covered))

    return _with(_with(F.transform(words, lambda x: F.xxhash64(x)), windows), count)


def _words(text: Column) -> Column:
    """All gaps become single spaces first, since splitting on one plain character needs no regular expression."""
    for gap in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.filter(F.split(text, " "), lambda x: x != "")


def measures(text: Column, stop_words: Iterable[str]) -> Column:
    """A struct with the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    stops = sorted(set(stop_words))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(stops))).alias("n_stop_words"))

    return F.struct(
        _with(_words(text), of_words).alias("w"),
        _with(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))


def compile_rules(rules: Iterable[Rule]) -> Column:
    """One boolean expression over the measures: whether a document passes every rule."""
    passed = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed = passed & (F.col(rule.measure) >= F.lit(rule.least))
        if rule.most is not None:
            passed = passed & (F.col(rule.measure) <= F.lit(rule.most))
    return passed


def judge_quality(docs: DataFrame, rules: Iterable[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text",
                  stop_words: Iterable[str] | None = None) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts of under ten words and texts of which over a fifth of
    the words lie in repeated windows; ``kept`` needs every rule passed besides. Null
    and empty texts have no words and fail. Repeated rows are judged one by one, an
    empty table gives an empty one, and other columns are ignored.
    """
    if stop_words is None:
        stop_words = [w for words in STOP_WORDS.values() for w in words]
    m = docs.select(F.col(id_col), measures(F.col(text_col), stop_words).alias("m"))
    per = lambda a, b: F.when(b > 0, a / b).otherwise(F.lit(0.0))
    counted = m.select(
        id_col, "m.w.n_words", "m.w.word_chars", "m.n_symbols", "m.l.n_dup_lines", "m.w.n_repeat_words",
        per(F.col("m.w.word_chars"), F.col("m.w.n_words")).alias("mean_word_chars"),
        per(F.col("m.n_symbols"), F.col("m.w.n_words")).alias("symbols_per_word"),
        per(F.col("m.w.n_stop_words"), F.col("m.w.n_words")).alias("stop_word_ratio"),
        per(F.col("m.l.n_dup_lines"), F.col("m.l.n_lines")).alias("duplicate_line_ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))
