"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter per language, stored bit-sliced: each position holds a bit
mask of languages, so a few lookups give every language that knows an n-gram.
A mask has as many 64-bit words as the languages need.
A text's language is the one that knows most of its n-grams, after taking off
the share its filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts that the filters are built from, about, and how many of them a rare language has at least.
TRAINING_ROWS = 20_000
LANGUAGE_ROWS = 200
NGRAM_LETTERS = (3, 4)
# An n-gram belongs to a language if it makes up this share of its n-grams, and has there at least this
# fraction of its highest share in any language.
LEAST_SHARE = 1e-5
LEAST_OF_HIGHEST = 0.5
FILTER_BITS = 20
HASHES = 2
# Languages in one word of a bit mask.
WORD_LANGUAGES = 64
# Characters of a text looked up at a time.
PART_CHARACTERS = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0][codes]


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of a text's n-grams of letters, a part of the text at a time; words are padded with a blank."""
    text = text or ""
    overlap = max(NGRAM_LETTERS) - 1
    for begin in range(0, len(text), PART_CHARACTERS):
        part = text[begin:begin + PART_CHARACTERS + overlap].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), dtype="<u4")
        letter = _is_letter(codes)
        keep = letter | np.append(False, letter[:-1]) | (np.arange(len(codes)) == 0)
        codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
        letter = letter[keep]
        if not letter.any():
            continue
        for n in NGRAM_LETTERS:
            count = len(codes) - n + 1
            if count <= 0:
                continue
            hashes = np.full(count, n, dtype=np.uint64)
            middle = np.ones(count, dtype=bool)
            for j in range(n):
                hashes = (hashes ^ codes[j:j + count]) * _FACTOR
                hashes ^= hashes >> np.uint64(29)
                if 0 < j < n - 1:
                    middle &= letter[j:j + count]
            yield hashes[middle]


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, the most frequent first, their bit-sliced filter and each one's chance of a false hit.

    ``masks`` has one row per 64 languages and one column per filter position.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_hits: np.ndarray


def _positions(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(64 - FILTER_BITS * (k + 1))) & np.uint64((1 << FILTER_BITS) - 1)
            for k in range(HASHES)]


def fit_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang``, for every language that labels a text.

    Rows with a null language or text are ignored. Of more than ``training_rows``
    rows about that many are used, and more where rare languages need them.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    rows = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    total = sum(rows.values())
    if total > training_rows:
        labelled = labelled.sampleBy("lang", {lang: min(1.0, max(training_rows / total, LANGUAGE_ROWS / n))
                                              for lang, n in rows.items()}, seed=5)

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                hashes = [h for text in texts for h in ngram_hashes(text)]
                if hashes:
                    values, seen = np.unique(np.concatenate(hashes), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "ngram": values.view(np.int64), "seen": seen})

    counts = labelled.mapInPandas(count, "lang string, ngram long, seen long") \
        .groupBy("lang", "ngram").agg(F.sum("seen").alias("seen")).persist()
    totals = {row["lang"]: row["total"] for row in counts.groupBy("lang").agg(F.sum("seen").alias("total"))
              .orderBy(F.desc("total"), "lang").collect()}
    # At most 1 / LEAST_SHARE n-grams of a language reach that share, so this table is bounded.
    share = F.col("seen") / F.create_map(*[F.lit(x) for item in totals.items() for x in item])[F.col("lang")] \
        if totals else F.lit(0.0)
    known = counts.withColumn("share", share).filter(F.col("share") >= LEAST_SHARE).toPandas()
    counts.unpersist()
    known = known[known["share"] >= LEAST_OF_HIGHEST * known.groupby("ngram")["share"].transform("max")]
    masks = np.zeros((-(-len(totals) // WORD_LANGUAGES), 1 << FILTER_BITS), dtype=np.uint64)
    false_hits = []
    for i, lang in enumerate(totals):
        hashes = known.loc[known["lang"] == lang, "ngram"].to_numpy(dtype=np.int64).view(np.uint64)
        word, bit = masks[i // WORD_LANGUAGES], np.uint64(1 << i % WORD_LANGUAGES)
        for positions in _positions(hashes):
            word[np.unique(positions)] |= bit
        false_hits.append(((word & bit) != 0).mean() ** HASHES)
    return LanguageFilters(tuple(totals), masks, np.array(false_hits))


def identify(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The language of a text and its share of all languages' corrected hits."""
    hits, total = np.zeros(len(filters.languages)), 0
    for hashes in ngram_hashes(text):
        positions = _positions(hashes)
        found = [np.bitwise_and.reduce([word[p] for p in positions]) for word in filters.masks]
        hits += [np.count_nonzero(found[i // WORD_LANGUAGES] & np.uint64(1 << i % WORD_LANGUAGES))
                 for i in range(len(hits))]
        total += len(hashes)
    if not total and not any(c.isalpha() for c in text or "") or not len(hits):
        return "und", 0.0
    corrected = np.maximum(hits - total * filters.false_hits, 0) / (1 - filters.false_hits + 1e-9)
    best = int(np.argmax(corrected))
    return filters.languages[best], float(corrected[best] / max(corrected.sum(), 1e-9))


def language(text: Column, filters: LanguageFilters) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text; ``und`` and 0 for null texts and those without letters."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(text, filters) for text in texts], columns=["lang_pred", "score"])

    return predict(text)
