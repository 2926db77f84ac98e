"""Log-bilinear language model: trained by noise-contrastive estimation, normalised when scoring.

The model predicts a word's class from the two words before it.  The
``SHORTLIST`` most frequent words are classes of their own; all others share a
class, within which a word has its smoothed share of the corpus counts.  So
every word, seen or not, has a probability, and they sum to one.

Corpus counts cover all training texts and stay distributed: the tasks know the
``LOCAL_WORDS`` most frequent words, and the rest meet their counts in a join.
Training is distributed too: every task trains on all texts of its partition,
starting from the same parameters, and the results are averaged by their
number of tokens.

Scores are exact.  The contexts are few, and each of the two words adds its own
part to a class's score, so the normalisers of all pairs are one matrix product.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.workspace import checkpoint_root

SHORTLIST = 1022
ENDINGS = 256
LOCAL_WORDS = 200_000
WIDTH = 16
NOISE = 32
BATCH = 1024
LEAST_STEPS = 300
RATE = 0.3
COUNTED_WORDS = 300_000
#: Texts read at once.
TEXTS = 100
#: Stands for the end of a text; no word is empty.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, in UTF-8; null is empty."""
    return (text or "").encode("utf-8", "replace").lower().split()


@dataclass
class Model:
    """``words`` maps a word to its row in ``counts``, ``classes`` and ``contexts``.

    The last row stands for every word that is not listed."""

    words: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray
    total: int
    distinct: int
    rest: int
    target: np.ndarray
    context: np.ndarray
    bias: np.ndarray

    @property
    def start(self) -> int:
        """Context number of what precedes a text."""
        return self.context.shape[1] - 1

    def read(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Words of all texts, each followed by its end; the words' rows; where each text starts."""
        words: list[bytes] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += tokens(text)
            words.append(END)
        get, unlisted = self.words.get, len(self.words)
        rows = np.array([get(w, unlisted) for w in words], np.int64)
        return words, rows, np.array(starts, np.int64)

    def pairs(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Context numbers of the last and the second last word before each token, within its text."""
        last = np.roll(self.contexts[rows], 1)
        last[starts] = self.start
        second = np.roll(last, 1)
        second[starts] = self.start
        return last, second


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) over all texts, with one end of text per row; null texts are empty."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(tokens(text))
                counts[END] += 1
                if len(counts) >= COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    parts = docs.select(F.col(text_column).alias("text")).mapInPandas(count, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def untrained(counts: DataFrame) -> Model:
    """The model that gives every class its share of the corpus, whatever comes before."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    listed = counts.orderBy(F.desc("n"), "word").limit(LOCAL_WORDS).toArrow()
    words = listed["word"].to_pylist()
    own = min(SHORTLIST, len(words))
    n = np.append(listed["n"].to_numpy(), 0).astype(np.int64)
    # Two bytes a number: such rows are sorted fastest.
    classes = np.minimum(np.arange(len(n)), own).astype(np.int16)
    # As context, a word outside the shortlist is known by its ending.
    endings = [zlib.crc32(w.strip(b".,;:!?\"'()")[-3:]) % ENDINGS for w in words[own:]]
    contexts = np.concatenate([np.arange(own), own + np.array([*endings, ENDINGS], np.int64)]).astype(np.int16)
    rest = int(total - n[:own].sum() + distinct - own + 1)
    share = np.append(n[:own] + 1, rest).astype(float)
    rng = np.random.default_rng(11)
    return Model(
        {w: i for i, w in enumerate(words)}, n, classes, contexts, int(total), int(distinct), rest,
        rng.normal(0, 0.1, (own + 1, WIDTH)).astype(np.float32),
        rng.normal(0, 0.1, (2, own + ENDINGS + 2, WIDTH)).astype(np.float32),
        np.log(share / share.sum()).astype(np.float32),
    )


def _summed(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of the value vectors that fall on each of ``count`` rows."""
    order = rows.argsort(kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sums = np.zeros((count, values.shape[1]), np.float32)
    sums[ordered[first]] = np.add.reduceat(values.take(order, axis=0), first, axis=0)
    return sums


class _Trainer:
    """Noise-contrastive estimation with the noise words of a batch in common, so that its scores are one product.

    A bias is kept as one more column of its word's vector, which the state meets with a one."""

    def __init__(self, model: Model):
        noise = np.exp(model.bias.astype(float))
        self.drawn_below = np.cumsum(noise / noise.sum())
        self.log_noise = np.log(noise / noise.sum() * NOISE).astype(np.float32)
        self.words = np.column_stack([model.target, model.bias])
        self.last, self.second = (np.column_stack([c, np.full(len(c), 0.5, np.float32)]) for c in model.context)
        self.squares = [np.full_like(p, 1e-3) for p in (self.words, self.last, self.second)]
        self.rng = np.random.default_rng(5)
        self.steps = 0

    def step(self, target: np.ndarray, last: np.ndarray, second: np.ndarray) -> None:
        drawn = np.minimum(np.searchsorted(self.drawn_below, self.rng.random(NOISE)), len(self.words) - 1)
        state = self.last.take(last, axis=0) + self.second.take(second, axis=0)
        true, noise = self.words.take(target, axis=0), self.words[drawn]
        right = 1 / (1 + np.exp(np.einsum("ij,ij->i", state, true) - self.log_noise[target]))
        wrong = -1 / (1 + np.exp(self.log_noise[drawn] - state @ noise.T))
        back = right[:, None] * true + wrong @ noise
        back[:, -1] = 0
        to_words = _summed(target, right[:, None] * state, len(self.words))
        np.add.at(to_words, drawn, wrong.T @ state)
        changes = to_words, _summed(last, back, len(self.last)), _summed(second, back, len(self.second))
        for parameter, square, change in zip((self.words, self.last, self.second), self.squares, changes):
            change /= len(target)
            square += change * change
            parameter += RATE * change / np.sqrt(square)
        self.steps += 1

    def parameters(self) -> np.ndarray:
        """Target vectors, context vectors and biases in one row."""
        parts = self.words[:, :-1], self.last[:, :-1], self.second[:, :-1], self.words[:, -1]
        return np.concatenate([p.ravel() for p in parts]).astype(float)


def _training_rows(model: Model, frames: Iterator[list[str | None]]) -> Iterator[np.ndarray]:
    """(class, last, second last) of all tokens, in batches; only the last one may be short."""
    left = np.zeros((3, 0), np.int16)
    for texts in frames:
        for at in range(0, len(texts), TEXTS):
            _, rows, starts = model.read(texts[at : at + TEXTS])
            left = np.concatenate([left, np.stack([model.classes[rows], *model.pairs(rows, starts)])], axis=1)
            whole = left.shape[1] - left.shape[1] % BATCH
            for cut in range(0, whole, BATCH):
                yield left[:, cut : cut + BATCH]
            left = left[:, whole:]
    if left.shape[1]:
        yield left


def train(docs: DataFrame, model: Model, text_column: str = "text") -> Model:
    """Fit the model to all texts of the table.

    Each task makes one pass over its partition, and goes over the last batches
    again where the partition is too small for ``LEAST_STEPS`` steps."""

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer, seen, recent = _Trainer(model), 0, []
        for batch in _training_rows(model, (frame["text"].tolist() for frame in frames)):
            trainer.step(*batch)
            seen += batch.shape[1]
            recent = [*recent, batch] if trainer.steps < LEAST_STEPS else []
        while recent and trainer.steps < LEAST_STEPS:
            trainer.step(*recent[trainer.steps % len(recent)])
        if seen:
            flat = trainer.parameters()
            yield pd.DataFrame({"at": np.arange(len(flat)), "value": flat * seen, "weight": seen})

    parts = docs.select(F.col(text_column).alias("text")).mapInPandas(fit, "at int, value double, weight long")
    means = parts.groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow()
    if not len(means):
        return model
    flat = means.sort_by("at")["value"].to_numpy().astype(np.float32)
    cuts = np.cumsum([model.target.size, model.context.size])
    target, context, bias = np.split(flat, cuts)
    return replace(model, target=target.reshape(model.target.shape), context=context.reshape(model.context.shape), bias=bias)


class Scorer:
    """Normalised log10 probabilities of tokens.

    ``last`` and ``second`` hold what each context adds to the score of each class,
    ``normalisers`` the log of the summed scores of all classes for every pair of contexts."""

    def __init__(self, model: Model):
        self.model = model
        self.last = model.context[0] @ model.target.T + model.bias
        self.second = model.context[1] @ model.target.T
        tops = [scores.max(axis=1, keepdims=True).astype(float) for scores in (self.last, self.second)]
        sums = np.exp(self.last - tops[0]) @ np.exp(self.second - tops[1]).T
        self.normalisers = (np.log(sums) + tops[0] + tops[1].T).astype(np.float32)

    def class_scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's class after the tokens before it in its text."""
        classes = self.model.classes[rows]
        last, second = self.model.pairs(rows, starts)
        return (self.last[last, classes] + self.second[second, classes] - self.normalisers[last, second]) / np.log(10)


def score(docs: DataFrame, model: Model, counts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text, under the model and under smoothed word frequencies.

    A null or empty text is its end alone.  Repeated rows and rows without an id
    are scored each; an empty table gives an empty result; further columns are
    ignored.  Trained on nothing, the model gives every token probability one,
    as there is only one kind of token.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score)."""
    slots, own = np.log10(model.total + model.distinct + 1), len(model.bias) - 1
    columns = ["key", "doc_id", "word", "n_tokens", "n_known", "base_score", "score"]
    scorer = Scorer(model)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 40
        log_count = np.log10(model.counts + 1.0)
        for frame in frames:
            for at in range(0, len(frame), TEXTS):
                part = frame.iloc[at : at + TEXTS]
                words, rows, starts = model.read(part["text"].tolist())
                keys = number + np.arange(len(part))
                number += len(part)
                listed, logs = rows < len(model.words), log_count[rows]
                inner = model.classes[rows] == own
                full = scorer.class_scores(rows, starts) + inner * (logs - np.log10(model.rest))
                sums = [np.add.reduceat(x, starts) for x in (np.ones(len(rows), np.int64), listed.astype(np.int64), logs - slots, full)]
                ids = part["doc_id"].astype("Int64").array
                # A word never holds a space, so this key meets no count and each text its own.
                yield pd.DataFrame(dict(zip(columns, (keys, ids, [b" %d" % k for k in keys.tolist()], *sums))))
                rare = np.flatnonzero(~listed)
                text = np.searchsorted(starts, rare, side="right") - 1
                if len(rare):
                    yield pd.DataFrame(dict(zip(columns, (keys[text], ids[text], [words[i] for i in rare.tolist()], 0, 0, 0.0, 0.0))))

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    parts = slim.mapInPandas(
        read, "key long, doc_id long, word binary, n_tokens long, n_known long, base_score double, score double")
    # What a listed word has in full, an unlisted one gets here: the log of its count.
    rarest = int(model.counts[:-1].min()) if model.words else 0
    unlisted = counts.where(F.col("n") <= rarest)
    more = F.log10(F.coalesce("n", F.lit(0)) + 1)
    known = F.col("n").isNotNull().cast("long")
    return parts.join(unlisted, "word", "left").groupBy("key", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + known).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + more).alias("base_score"),
        F.sum(F.col("score") + more).alias("score"),
    ).drop("key")


def fit_and_score(training: DataFrame, docs: DataFrame) -> DataFrame:
    """Learn from one table of documents and score another; see ``score``."""
    checkpoint_root(docs.sparkSession)
    counts = count_words(training).checkpoint()
    return score(docs, train(training, untrained(counts)), counts)
