"""Toxicity by a weighted lexicon that is learnt from labelled texts.

Texts are folded first: lower case, look-alike letters and digits that stand for letters
become plain letters, everything else a space. Accents stay, since they can tell a toxic word
from a harmless one; they may also disguise a word, so a text is read a second time without them.
An automaton then finds lexicon entries at the starts of words. Entries are beginnings of words, whole words and two-word phrases; where
several start at one word, the longest counts. So a longer entry of weight zero is an
exception: a harmless word or phrase that begins like a toxic one.

The weights found are added up, divided by the text's length and set against a cut that is
chosen on labelled texts which the lexicon has not seen.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir

#: Labelled texts that the lexicon and the cut are fitted on at most; every text is scored.
SAMPLE_ROWS = 12_000
#: Entries the lexicon holds at most, by weight and support.
LEXICON_ROWS = 20_000
#: An entry's log-odds, and the share of toxic texts that have it, at least.
LEAST_ODDS = 3.0
LEAST_SHARE = 0.02
BEGINNINGS = range(3, 9)
#: A text at the cut scores this much.
CUT_SCORE = 0.7
#: Characters that every text counts as longer than it is, so that one word is no verdict.
PADDING = 60

#: Digits and signs read as letters, and Greek and Cyrillic letters that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "013457@$" + "αβεικνορτυχ" + "авекмнорстухіјѕ",
        "oieastas" + "abeiknoptux" + "abekmhopctyxijs",
        strict=True,
    )
)


def _folded_character(c: str, accents: bool) -> str:
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    if accents and unicodedata.name(c, "").startswith("LATIN"):
        return c
    plain = unicodedata.normalize("NFKD", c)[0]
    if plain in LOOK_ALIKES:
        return LOOK_ALIKES[plain]
    return plain.lower() if plain.isalpha() else " "


@lru_cache(maxsize=2)
def _folding(accents: bool) -> dict[int, str]:
    """For every character of the alphabets up to Cyrillic, of punctuation and of the full-width forms."""
    ranges = (range(0x530), range(0x1E00, 0x2070), range(0xFF00, 0xFFEF))
    return {code: _folded_character(chr(code).lower()[0], accents) for codes in ranges for code in codes}


def fold(text: str, accents: bool = True) -> str:
    """The text in lower-case letters, with a space before and after it; as long with ``accents`` as without."""
    return f" {unicodedata.normalize('NFC', text).translate(_folding(accents))} "


def _entries(text: str) -> Counter[str]:
    """How often the text has each entry that a lexicon may hold."""
    words = fold(text).split()
    found = Counter(f" {a} {b} " for a, b in zip(words, words[1:]))
    for word, times in Counter(words).items():
        found[f" {word} "] = times
        for n in BEGINNINGS:
            if n <= len(word):
                found[f" {word[:n]}"] += times
    return found


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the weight per character that scores ``CUT_SCORE``."""

    entries: tuple[tuple[str, float], ...]
    cut: float

    def density(self, text: str) -> float:
        folded, plain = fold(text), fold(text, accents=False)
        found = self._found(folded)
        if plain != folded:
            for start, weight in self._found(plain).items():
                found[start] = max(weight, found.get(start, 0.0))
        return sum(found.values()) / (len(folded) + PADDING)

    def _found(self, folded: str) -> dict[int, float]:
        """Weights by the places where entries start."""
        if not self.entries:
            return {}
        # a longer entry from the same start comes later
        return {end - size: weight for end, (size, weight) in _automaton(self.entries).iter(folded)}

    def score(self, text: str) -> float:
        density = self.density(text)
        return density / (density + self.cut * (1 - CUT_SCORE) / CUT_SCORE)


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in entries:
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()
    return automaton


def _entry_counts(sample: DataFrame) -> DataFrame:
    """``entry``, how many ``toxic`` and ``clean`` texts have it, and how often: ``toxic_times``, ``clean_times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, times = (Counter(), Counter()), (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = _entries(text.as_py())
                texts[toxic.as_py()].update(found.keys())
                times[toxic.as_py()].update(found)
            entries = list(texts[0] | texts[1])
            counts = (texts[1], texts[0], times[1], times[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), *[pa.array([c[e] for e in entries], pa.int64()) for c in counts]],
                names=["entry", *numbers],
            )

    numbers = ["toxic", "clean", "toxic_times", "clean_times"]
    counted = sample.select("text", "toxic").mapInArrow(count, f"entry string, {', '.join(f'{n} long' for n in numbers)}")
    return counted.groupBy("entry").agg(*[F.sum(n).alias(n) for n in numbers])


def _weights(sample: DataFrame) -> tuple[tuple[str, float], ...]:
    """Lexicon entries with their log-odds among the words of toxic and clean texts, and exceptions with zero."""
    toxic = sample.filter("toxic = 1").count()
    counts = _entry_counts(sample).checkpoint()
    words = counts.filter(F.col("entry").rlike("^ [^ ]+ $")).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("toxic_times", "clean_times")]
    ).first()
    odds = F.log((F.col("toxic_times") + 0.5) / (words.toxic_times + 1)) - F.log(
        (F.col("clean_times") + 0.5) / (words.clean_times + 1)
    )
    counts = counts.withColumn("odds", odds)
    marked = (
        counts.filter((F.col("odds") >= LEAST_ODDS) & (F.col("toxic") >= max(2, math.ceil(LEAST_SHARE * toxic))))
        .orderBy(F.desc("odds"), F.desc("toxic"), "entry")
        .limit(LEXICON_ROWS)
    )
    beginnings = F.array(*[F.substring("entry", 1, n + 1) for n in BEGINNINGS])
    exceptions = (
        counts.filter((F.col("odds") <= 0) & (F.col("clean") >= 2))
        .withColumn("start", F.explode(beginnings))
        .join(F.broadcast(marked.select(F.col("entry").alias("start"))), "start", "left_semi")
        .select("entry", "clean")
        .distinct()
        .orderBy(F.desc("clean"), "entry")
        .limit(LEXICON_ROWS)
    )
    weights = {r.entry: 0.0 for r in exceptions.collect()} | {r.entry: r.odds for r in marked.collect()}
    return tuple(sorted(weights.items()))


def _best_cut(densities: np.ndarray, toxic: np.ndarray) -> float:
    """The density that best tells the labels apart by F1; among equals, amid the widest gap."""
    order = np.argsort(-densities)
    densities, toxic = densities[order], toxic[order]
    if not toxic.any() or not densities[0]:
        return 1.0
    below = np.append(densities[1:], 0.0)
    f1 = 2 * np.cumsum(toxic) / (np.arange(1, len(toxic) + 1) + toxic.sum())
    f1[densities <= below] = -1
    best = np.flatnonzero(f1 == f1.max())
    at = best[np.argmax((densities - below)[best])]
    return float(densities[at] + below[at]) / 2


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit a lexicon on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``SAMPLE_ROWS`` labelled texts are used at most, drawn by a hash of their id: three
    quarters for the entries, the rest for the cut. Without toxic texts nothing is toxic.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id", "toxic")
        .limit(SAMPLE_ROWS)
    )
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
    sample = texts.join(F.broadcast(drawn), "doc_id").checkpoint()
    fit, rest = F.pmod("draw", F.lit(4)) > 0, F.pmod("draw", F.lit(4)) == 0
    lexicon = Lexicon(_weights(sample.filter(fit)), 1.0)
    seen = sample.filter(rest).select(_of_texts(F.col("text"), lexicon.density).alias("density"), "toxic").collect()
    cut = _best_cut(np.array([r.density for r in seen]), np.array([r.toxic for r in seen])) if seen else 1.0
    return Lexicon(lexicon.entries, cut)


def _of_texts(text: Column, measure: Callable[[str], float]) -> Column:
    @F.arrow_udf("double")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py()) for t in texts], type=pa.float64())

    return measured(F.coalesce(text, F.lit("")))


def score(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column from 0 to 1; NULL and empty texts score 0, long ones are read whole."""
    return _of_texts(text, lexicon.score)
