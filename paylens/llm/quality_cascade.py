"""Rule-based quality filtering of documents, cheapest telling rule first.

Each rule rejects a document on one measure of its text. On a sample every
rule is timed and its rejections counted; documents then meet the rules in
order of rejections per second, and those already rejected skip the rest. The
order changes the cost only, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import written

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 8
# Documents that rules are timed on, about.
SAMPLE_ROWS = 2000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column, words: Column) -> Column:
    return F.size(words).cast("long")


def word_characters(text: Column, words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column, words: Column) -> Column:
    joined = F.coalesce(text, F.lit(""))
    return (F.length(joined) - F.length(F.regexp_replace(joined, SYMBOLS, ""))).cast("long")


def repeated_lines(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def _covered(windows: Column) -> Column:
    """Words lying in a window whose hash occurs more than once; ``windows`` is in text order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeated = bound(placed, lambda rows: F.filter(rows, lambda row, i: (
        F.coalesce(F.get(rows, i - 1)["hash"] == row["hash"], F.lit(False))
        | F.coalesce(F.get(rows, i + 1)["hash"] == row["hash"], F.lit(False)))))
    starts = F.sort_array(F.transform(repeated, lambda row: row["at"]))
    return bound(starts, lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)),
                                             F.lit(WINDOW_WORDS)).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n))


def repeated_words(text: Column, words: Column) -> Column:
    """Words lying in an eight-word window that the text holds twice or more."""
    none = F.lit(0).cast("long")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = bound(hashes, lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW_WORDS)])),
        F.lit(1), F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0))))
    return F.when(F.size(words) <= WINDOW_WORDS, none).otherwise(
        bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(none)))


def words_with_letters(text: Column, words: Column) -> Column:
    return F.size(F.filter(words, lambda word: word.rlike(r"\p{L}"))).cast("long")


def stuttered_words(text: Column, words: Column) -> Column:
    """Words that equal the word before them."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))).cast("long")


MEASURES = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
    "n_letter_words": words_with_letters,
    "n_stuttered": stuttered_words,
}

# Name of a rule -> whether a document is rejected, given a function from a measure's name to its column.
BASE_RULES = {
    "too_short": lambda m: m("n_words") < 20,
    "repeated_passages": lambda m: 100 * m("n_repeat_words") > 30 * m("n_words"),
}
RULES = BASE_RULES | {
    "symbols": lambda m: 10 * m("n_symbols") > 3 * m("n_words"),
    "repeated_lines": lambda m: 10 * m("n_dup_lines") > m("n_words"),
    "word_length": lambda m: ~m("word_chars").between(2 * m("n_words"), 15 * m("n_words")),
    "stuttering": lambda m: 10 * m("n_stuttered") > 3 * m("n_words"),
    "few_letters": lambda m: 10 * m("n_letter_words") < 7 * m("n_words"),
}


def _on_text(body: Callable[[Callable[[str], Column]], Column]) -> Column:
    """``body`` given a function from a measure's name to its value for ``text``, split into words once."""
    text = F.col("text")
    return bound(words_of(text), lambda words: body(lambda name: MEASURES[name](text, words)))


def ordered_rules(docs: DataFrame, rules: dict = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of about ``sample_rows`` documents, most first."""
    total = docs.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = written(docs.select("text").sample(fraction=share, seed=1), "quality-sample")
    gain = {}
    for name, rule in rules.items():
        rejects = _on_text(rule)
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda name: (-gain[name], name))


def first_failed(order: list[str], measure: Callable[[str], Column], rules: dict = RULES) -> Column:
    """The first rule of ``order`` that rejects a document, else null; later rules aren't computed."""
    return F.coalesce(*[F.when(rules[name](measure), F.lit(name)) for name in order])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns; null and empty texts are too short."""
    order = ordered_rules(docs)
    return docs.filter(_on_text(lambda measure: first_failed(order, measure)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's measures and verdict, one row per input row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short, or too many
    repeated passages), ``kept`` and ``failed_rule``. A null text counts as
    empty; other columns are ignored.
    """
    order = [name for name in ordered_rules(docs) if name not in BASE_RULES]
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text, words = F.col("text"), F.col("words")
    measured = docs.select("doc_id", "text", words_of(text).alias("words")) \
        .select("*", *[MEASURES[name](text, words).alias(name) for name in shown])

    def measure(name: str) -> Column:
        return F.col(name) if name in shown else MEASURES[name](text, words)

    failed = first_failed([*BASE_RULES, *order], measure)
    return measured.withColumn("failed_rule", failed).select(
        "doc_id", *shown,
        F.coalesce(F.col("failed_rule").isin(*BASE_RULES), F.lit(False)).alias("base_failed"),
        F.col("failed_rule").isNull().alias("kept"), "failed_rule")
