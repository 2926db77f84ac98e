"""Language identification by words first, backing off to character n-grams.

A word that any language's model knows is scored by its log frequency in each
language.  A word that none knows is scored by its character n-grams, the
longest length of which at least one n-gram is known, down to single letters.
The language with the largest sum over all words of the text wins.

The model is fitted on a documented, bounded sample of the labelled rows and
has a bounded number of words and n-grams, so it fits in every task.  Whole
texts are scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TRAIN_DOCS_PER_LANGUAGE = 5_000
MODEL_WORDS = 200_000
MODEL_GRAMS = 200_000
LONGEST_GRAM = 5
CACHED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log10 frequencies per word and per n-gram; one row of ``word_scores`` or ``gram_scores`` each."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def backoff(self, word: str) -> np.ndarray:
        """Mean scores of the longest known n-grams of a word that the model lacks."""
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i : i + n])) is not None]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            words: Counter[str] = Counter()
            for text in texts:
                words.update(_WORD.findall(text.lower()))
            if words:
                yield pd.DataFrame({"lang": lang, "term": list(words), "n": list(words.values())})


def _grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, part in frame.groupby("lang"):
            grams: Counter[str] = Counter()
            for word, n in zip(part["term"], part["n"]):
                padded = f" {word} "
                for size in range(1, LONGEST_GRAM + 1):
                    for i in range(len(padded) - size + 1):
                        grams[padded[i : i + size]] += n
            yield pd.DataFrame({"lang": lang, "term": list(grams), "n": list(grams.values())})


def _scores(counts: DataFrame, languages: list[str], totals: dict[str, int], limit: int) -> tuple[dict[str, int], np.ndarray]:
    """Log10 relative frequencies, per language, of the ``limit`` most frequent terms over all languages.

    A language without the term gets a tenth of one occurrence in the largest
    language, so that little text is no advantage."""
    in_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    most = counts.groupBy("term").agg(F.sum("n").alias("total"), *in_language).orderBy(F.desc("total"), "term").limit(limit)
    table = most.toArrow()
    found = np.column_stack([table[f"n{i}"].to_numpy() for i in range(len(languages))]).astype(float)
    every = np.array([totals[lang] for lang in languages], dtype=float)
    return {term: i for i, term in enumerate(table["term"].to_pylist())}, np.log10(np.maximum(found / every, 0.1 / every.max()))


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
          docs_per_language: int = TRAIN_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on labelled documents.

    Rows without a text or a language teach nothing.  Of a language with more
    than ``docs_per_language`` rows an even sample of about that many is read,
    chosen by a hash of the text.  The model knows the languages that have words
    there, which may be none."""
    labelled = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    nothing = LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for lang in sorted(sizes)
                           for x in (lang, min(1_000_000, math.ceil(1e6 * docs_per_language / sizes[lang])))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
    shape = "lang string, term string, n long"
    words = sample.mapInPandas(_counted, shape).groupBy("lang", "term").agg(F.sum("n").alias("n")).persist()
    grams = words.mapInPandas(_grams, shape).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        words.unpersist()
        return nothing
    lengths = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(
        F.sum(F.col("n") * (F.length("term") + 2)).alias("n")).collect()}
    known = _scores(words, languages, totals, MODEL_WORDS)
    parts = _scores(grams, languages, lengths, MODEL_GRAMS)
    words.unpersist()
    return LanguageModel(languages, *known, *parts)


def predict(text: str | None, model: LanguageModel, cache: dict[str, np.ndarray]) -> tuple[str, float]:
    """Language of one text and its posterior probability; ``cache`` keeps backed-off words."""
    words = _WORD.findall((text or "").lower())
    if not model.languages or not any(c.isalpha() for w in words for c in w):
        return UNKNOWN, 0.0
    get = model.words.get
    found = np.array([get(w, -1) for w in words])
    total = model.word_scores[found[found >= 0]].sum(axis=0)
    for i in np.flatnonzero(found < 0).tolist():
        word = words[i]
        scores = cache.get(word)
        if scores is None:
            if len(cache) >= CACHED_WORDS:
                cache.clear()
            scores = cache[word] = model.backoff(word)
        total = total + scores
    best = int(total.argmax())
    return model.languages[best], float(1 / np.power(10.0, np.maximum(total - total[best], -300)).sum())


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score) of a text column.

    A text that is null or has no letter is ``und`` with score 0; of equally
    likely languages the first by name is given.  Only the text is looked at."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, np.ndarray] = {}
        for batch in batches:
            yield pd.DataFrame([predict(t, model, cache) for t in batch], columns=["lang_pred", "score"])

    return identify(text)
