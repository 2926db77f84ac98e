"""Finding secrets in texts: fixed patterns, and a conditional random field for what they miss.

Three patterns find values assigned to names such as ``password``, access keys
and long hexadecimal keys.  A linear-chain conditional random field then tags
every token as the begin of a secret, its inside, or outside, from the token's
shape, the tokens beside it and features of the text as a whole.  It finds
secrets written in ways no pattern lists, say ``the password is x7Gq...``.

The field learns from a bounded sample of excerpts: what the patterns find in
them, and made-up secrets and harmless look-alikes put between their words.

In decoding, a token is outside on every best path if no choice of neighbours
could make up for its score.  Nearly all tokens are; only the short runs
between them go through Viterbi's recursion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every name begins with one of four letters; looking at that letter first passes over most places in a text.
ASSIGNED = re.compile(r"""(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
IN_NAMES = ["password", "passwd", "secret", "token", "key"]
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "tagged"]

TOKEN = re.compile(r"[\w+/.\-]+|[^\w\s]")
TURN = re.compile(r"(?<=\d)(?=\D)|(?<=\D)(?=\d)")
SIGN = re.compile(r"[+/_-]")
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 4096
SHORTEST = 8

EXCERPTS = 4000
EXCERPT_LENGTH = 240
STEPS = 120
WINDOW = 16
TOKENS_AT_ONCE = 400_000
REMEMBERED_TOKENS = 500_000


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the patterns find, in order."""
    # Most texts hold none of the names, and looking for plain words is far cheaper than matching the pattern.
    found, lower = [], text.lower()
    if any(name in lower for name in IN_NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX_KEY.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(token: str) -> int:
    """What a token looks like: kinds of characters, length, and how often letters and digits take turns."""
    if len(token) == 1:
        return crc32(token.encode()) % MARKS
    core, kinds, turns = token.strip(".-_/+"), 0, 0
    rest = core[1:]
    kinds += (core.upper() != core) + 2 * (rest.lower() != rest) + 8 * (not core.isascii())
    if not core.isalpha():
        changes = len(TURN.findall(core))
        kinds += 4 * (changes > 0 or core[:1].isdigit()) + 16 * bool(SIGN.search(core)) + 32 * ("." in core)
        turns = min(changes, 7)
    return MARKS + (kinds * 8 + turns) * 8 + min(len(core) // 4, 7)


MARKS = 64
SHAPES = MARKS + 64 * 8 * 8


def name_of(token: str) -> int:
    """Bucket of a token's letters without case, by which its neighbours know it."""
    return 1 + crc32(token.strip(".-_/+").lower().encode()) % (BUCKETS - 1)


def text_feature(tokens: int, marks: int) -> int:
    """Kind of text: how long it is, and how many of its tokens are single marks, as in code and settings."""
    return min(int(tokens).bit_length() // 3, 3) * 4 + min(10 * int(marks) // max(int(tokens), 1), 3)


@dataclass
class Field:
    """Scores of the three tags by feature, and of each tag after another."""

    own: np.ndarray
    around: np.ndarray
    text: np.ndarray
    after: np.ndarray

    OFFSETS = (-3, -2, -1, 1)

    def scores(self, shapes: np.ndarray, names: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Scores of all tokens; ``names`` has three zeros before and one after the tokens."""
        out = self.own.take(shapes, axis=0) + self.text.take(text, axis=0)
        for weights, offset in zip(self.around, self.OFFSETS):
            out += weights.take(names[3 + offset : 3 + offset + len(shapes)], axis=0)
        return out

    def certainly_outside(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that are outside on every best path, whatever the tags beside them."""
        a = self.after
        gain = [(a[:, s, None] + a[None, s, :] - a[:, OUTSIDE, None] - a[None, OUTSIDE, :]).max() for s in (BEGIN, INSIDE)]
        return (scores[:, OUTSIDE] > scores[:, BEGIN] + gain[0]) & (scores[:, OUTSIDE] > scores[:, INSIDE] + gain[1])

    def best_tags(self, scores: np.ndarray) -> list[int]:
        """Viterbi's best path through a run of tokens with outside on both sides."""
        best, back = scores[0] + self.after[OUTSIDE], []
        for row in scores[1:]:
            step = best[:, None] + self.after
            back.append(step.argmax(axis=0))
            best = step.max(axis=0) + row
        tags = [int((best + self.after[:, OUTSIDE]).argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]


def _made_up_value(rng: np.random.Generator) -> str:
    """A random string as credentials have it; made up, it opens nothing."""
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    letters = [digits + "abcdef", upper + digits, lower + upper + digits, lower + digits, lower + upper + digits + "+/_-"][rng.integers(5)]
    return "".join(rng.choice(list(letters), rng.integers(12, 49))) + str(rng.integers(10))


NAMES = ["password", "passwd", "pwd", "secret", "token", "api key", "api_key", "access key", "credentials", "auth", "Passwort", "contraseña", "mot de passe"]
BEFORE_VALUE = ["=", ":", ": ", " ", " is ", " = \"", " -> ", ":\"", " '", "\": \""]


def _insertion(rng: np.random.Generator) -> tuple[str, int, int]:
    """A made-up secret after a name, or a harmless look-alike, with the span of the secret."""
    if rng.random() < 0.6:
        lead, value = f"{rng.choice(NAMES)}{rng.choice(BEFORE_VALUE)}", _made_up_value(rng)
        return lead + value, len(lead), len(lead) + len(value)
    number = int(rng.integers(10**15, 10**16))
    plain = [str(rng.choice(NAMES)), str(number), f"{number % 10**6}-{number % 97:02}", f"20{number % 100:02}-06-{number % 28 + 1:02}T10:{number % 60:02}",
             f"v{number % 9}.{number % 11}.{number % 7}", f"www.example.com/a{number % 1000}/page-{number % 50}", f"name.{number % 100}@example.com",
             f"room{number % 900}", f"IMG_{number % 10**8}.jpg"]
    return plain[rng.integers(len(plain))], 0, 0


def _labelled(excerpt: str, rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """Tokens and tags of an excerpt, near its first secret; one without gets an insertion between two words."""
    spans = [(m.start(2), m.end(2)) for m in ASSIGNED.finditer(excerpt) if m.end(2) - m.start(2) >= 6]
    spans += [m.span() for pattern in (ACCESS_KEY, HEX_KEY) for m in pattern.finditer(excerpt)]
    if not spans:
        gaps = [m.start() for m in re.finditer(r"\s", excerpt)] or [len(excerpt)]
        at, (inserted, start, end) = gaps[rng.integers(len(gaps))], _insertion(rng)
        excerpt = f"{excerpt[:at]} {inserted}{excerpt[at:]}"
        spans = [(at + 1 + start, at + 1 + end)] if end else []
    tokens, tags, last = [], [], None
    for m in TOKEN.finditer(excerpt):
        inside = next((s for s in spans if s[0] <= m.start() < s[1]), None)
        tags.append(OUTSIDE if inside is None else INSIDE if inside == last else BEGIN)
        tokens.append(m[0])
        last = inside
    middle = next((i for i, tag in enumerate(tags) if tag != OUTSIDE), int(rng.integers(len(tags) + 1)))
    around = slice(max(middle - WINDOW, 0), middle + WINDOW)
    return tokens[around], tags[around]


def fit(excerpts: list[str], steps: int = STEPS, seed: int = 7) -> Field:
    """Train a field by gradient ascent on the likelihood of whole tag sequences."""
    rng = np.random.default_rng(seed)
    rows = [r for r in (_labelled(e, rng) for e in excerpts) if r[0]]
    if not rows:
        rows = [_labelled("a b", rng)]
    length = max(len(tokens) for tokens, _ in rows)
    shapes, tags = np.zeros((2, len(rows), length), np.int64)
    names, mask, text = np.zeros((len(rows), length + 4), np.int64), np.zeros((len(rows), length)), np.zeros(len(rows), np.int64)
    for i, (tokens, labels) in enumerate(rows):
        n = len(tokens)
        shapes[i, :n], tags[i, :n], mask[i, :n] = [shape(t) for t in tokens], labels, 1
        names[i, 3 : 3 + n] = [name_of(t) for t in tokens]
        # An excerpt doesn't tell how long its text is, so that feature is drawn.
        text[i] = text_feature(1 << 3 * rng.integers(4), 0) // 4 * 4 + text_feature(n, sum(len(t) == 1 for t in tokens)) % 4

    weights = [np.zeros(s) for s in ((SHAPES, 3), (4, BUCKETS, 3), (16, 3), (3, 3))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    field, truth, flat = Field(*weights), np.eye(3)[tags], shapes.ravel()
    moves = np.einsum("nli,nlj,nl->ij", truth[:, :-1], truth[:, 1:], mask[:, 1:])
    for step in range(1, steps + 1):
        scores = field.own[shapes] + field.text[text][:, None]
        for around, offset in zip(field.around, Field.OFFSETS):
            scores += around[names[:, 3 + offset : 3 + offset + length]]
        scores *= mask[:, :, None]
        share, expected_moves = _expected(scores, field.after, mask)
        error = (truth - share) * mask[:, :, None]
        gradient = [np.stack([np.bincount(flat, error[:, :, k].ravel(), SHAPES) for k in range(3)], 1),
                    np.stack([np.stack([np.bincount(names[:, 3 + o : 3 + o + length].ravel(), error[:, :, k].ravel(), BUCKETS) for k in range(3)], 1)
                              for o in Field.OFFSETS]),
                    np.stack([np.bincount(text, error[:, :, k].sum(1), 16) for k in range(3)], 1), moves - expected_moves]
        for w, g, m, s in zip(weights, gradient, means, squares):
            g = g / len(rows) - 1e-5 * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return field


def _expected(scores: np.ndarray, after: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every tag, and the expected number of each move, by the forward-backward recursion."""
    emit, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(after)
    length = scores.shape[1]
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for i in range(1, length):
        f = np.einsum("ni,ij->nj", forward[:, i - 1], move) * emit[:, i]
        forward[:, i] = np.where(mask[:, i, None] > 0, f / f.sum(1, keepdims=True), forward[:, i - 1])
    for i in range(length - 2, -1, -1):
        b = np.einsum("nj,ij->ni", backward[:, i + 1] * emit[:, i + 1], move)
        backward[:, i] = np.where(mask[:, i + 1, None] > 0, b / b.sum(1, keepdims=True), 1)
    share = forward * backward
    left, right = forward[:, :-1].reshape(-1, 3), (emit * backward)[:, 1:].reshape(-1, 3)
    weight = mask[:, 1:].ravel() / ((left @ move) * right).sum(1)
    return share / share.sum(2, keepdims=True), left.T @ (right * weight[:, None]) * move


class Tagger(dict):
    """Finds secrets with a field; remembers every token seen as one number, its shape times BUCKETS plus its name."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def __missing__(self, token: str) -> int:
        self[token] = feature = shape(token) * BUCKETS + name_of(token)
        return feature

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """(start, end) of the secrets the field finds in each text."""
        if len(self) > REMEMBERED_TOKENS:
            self.clear()
        # Three empty places before each text keep its neighbours apart; no token has the name 0.
        found, lengths = [], []
        for text in texts:
            tokens = TOKEN.findall(text)
            found += [0, 0, 0]
            found += map(self.__getitem__, tokens)
            lengths.append(len(tokens))
        shapes, names = np.divmod(np.array(found, np.int64), BUCKETS)
        marks = (names > 0) & (shapes < MARKS)
        ends = np.cumsum(np.array(lengths, np.int64) + 3)
        starts = ends - lengths
        marked = np.r_[0, np.cumsum(marks)]
        kinds = [text_feature(n, marked[end] - marked[start]) for n, start, end in zip(lengths, starts, ends)]
        scores = self.field.scores(shapes, np.r_[0, 0, 0, names, 0], np.repeat(kinds, np.array(lengths, np.int64) + 3).astype(np.int64))
        maybe = ~self.field.certainly_outside(scores) & (names > 0)
        edges = np.flatnonzero(np.diff(np.r_[False, maybe, False]))
        out: list[list[tuple[int, int]]] = [[] for _ in texts]
        tagged: dict[int, list[tuple[int, int]]] = {}
        for first, last in zip(edges[::2], edges[1::2]):
            tags = self.field.best_tags(scores[first:last])
            if any(tags):
                text = int(np.searchsorted(ends, first, side="right"))
                tagged.setdefault(text, []).extend((int(first - starts[text]) + i, tag) for i, tag in enumerate(tags) if tag)
        for text, tags in tagged.items():
            places, last = [m.span() for m in TOKEN.finditer(texts[text])], None
            for i, tag in tags:
                start, end = places[i]
                if tag == INSIDE and out[text] and last == i - 1:
                    out[text][-1] = (out[text][-1][0], end)
                else:
                    out[text].append((start, end))
                last = i
        return [[(start, end) for start, end in spans if end - start >= SHORTEST] for spans in out]


def excerpts(docs: DataFrame, text_column: str = "text", most: int = EXCERPTS) -> list[str]:
    """At most ``most`` excerpts of texts to learn from, half of them around what a pattern finds.

    Which texts serve depends on their contents alone, so every run learns the same."""
    text = F.col(text_column)
    order = F.xxhash64(text)
    names = r"(?i)(?=[psta])(?:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16})"
    found, anywhere = F.regexp_instr(text, F.lit(names)), F.pmod(order, F.length(text)) + 1
    out = []
    for place in (F.when(found > 0, F.greatest(found - F.lit(EXCERPT_LENGTH // 2), F.lit(1))), anywhere):
        cut = docs.where(F.length(text) > 0).select(order.alias("_order"), F.substring(text, place.cast("int"), F.lit(EXCERPT_LENGTH)).alias("_cut"))
        out += [r["_cut"] for r in cut.where("_cut IS NOT NULL").orderBy("_order", "_cut").limit(most // 2).collect()]
    return out


def find_secrets(docs: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of every text, those of the patterns first and what the field adds beside them.

    ``spans`` lists start, end (exclusive, in code points) and kind, in order.
    A null or empty text has none.  Repeated rows are read each, a null id is
    kept, an empty table gives an empty result, and further columns are ignored.

    Returns (doc_id, spans)."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(field)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            # A batch of long texts is cut into parts of about as many tokens.
            parts = np.cumsum([len(t) // 6 for t in texts]) // TOKENS_AT_ONCE
            tagged = [s for part in np.unique(parts) for s in tagger.spans([t for t, p in zip(texts, parts) if p == part])]
            spans = []
            for text, more in zip(texts, tagged):
                found = pattern_spans(text)
                found += [(start, end, "tagged") for start, end in more if not any(s < end and start < e for s, e, _ in found)]
                spans.append([{"start": s, "end": e, "kind": k} for s, e, k in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "spans": spans})

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return slim.mapInPandas(read, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")
