"""Text quality from supervised subword embeddings.

Every word, pair of neighbouring words and run of three bytes of a word has a
learned vector, found by hashing. A text is the average of its
vectors; a softmax layer turns that into a probability for each class. Vectors
and layer are trained together by stochastic gradient descent in numpy.

A pair of words that the text has had before counts as one more n-gram, the
same for all texts, so that repetition can be learned. So does the end of the
text, the only n-gram of a text without words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.llm.batches import append_columns, code_words, gather_runs, limit_batches, sliced

LETTERS = 3
# N-grams that every text shares: its end, and a pair of words it has had before.
END, REPEATED = 0, 1
_SHARED = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def bucket(codes: np.ndarray, bits: int) -> np.ndarray:
    """Vector number of each 64-bit code: the shared n-grams' numbers are left out."""
    mixed = (codes ^ (codes >> np.uint64(29))) * _MIX >> np.uint64(64 - bits)
    return np.maximum(mixed.astype(np.int64), _SHARED)


def word_ngrams(words: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit code of each word, the n-grams of all words end to end, and where each word's start
    (one more at the end)."""
    framed = pc.binary_join_element_wise(b"<", words.cast(pa.binary()), b">", b"").cast(pa.large_binary())
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(framed)))])
    letters = np.frombuffer(b"".join(framed.to_pylist()), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.diff(ends))
    place = np.arange(len(letters)) - ends[owner]
    powers = np.cumprod(np.full(int(np.diff(ends).max(initial=1)), 0x100000001B3, np.uint64))
    whole = np.add.reduceat(letters * powers[place], ends[:-1]) if len(words) else np.empty(0, np.uint64)
    # The framed word's last two places start no run of letters; the word itself takes the first of them.
    code = letters.copy()
    for k in range(1, LETTERS):
        code[:-k] = code[:-k] << np.uint64(8) | letters[k:]
    code[ends[1:] - 2] = whole
    kept = np.ones(len(letters), bool)
    kept[ends[1:] - 1] = False
    return whole, bucket(code[kept], bits), ends - np.arange(len(ends))


@dataclass
class Ngrams:
    """N-grams of several texts: those of each different word, the pair that each word of a text ends
    (-1 for a text's first word), and how many pairs each text had before."""

    of_words: np.ndarray
    word_starts: np.ndarray
    codes: np.ndarray
    text_starts: np.ndarray
    pairs: np.ndarray
    repeated: np.ndarray


def text_ngrams(texts: pa.Array, bits: int) -> Ngrams:
    coded = code_words(texts)
    whole, ids, at = word_ngrams(coded.words, bits)
    if "" in (empty := coded.words.to_pylist()):
        # The one empty word of a text without words has no n-grams.
        k = empty.index("")
        ids = np.delete(ids, np.s_[at[k] : at[k + 1]])
        at[k + 1 :] -= at[k + 1] - at[k]
    codes, starts = coded.codes, coded.starts
    pairs, repeated = np.full(len(codes), -1), np.zeros(len(starts) - 1, np.int64)
    if len(codes) > 1:
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        second = np.flatnonzero(text[1:] == text[:-1]) + 1
        pair = (whole[codes[second - 1]] * np.uint64(31) + whole[codes[second]]) * _MIX
        pairs[second] = bucket(pair, bits)
        # Equal pairs of one text lie side by side once sorted with the text's number in front.
        owned = np.sort(text[second].astype(np.uint64) << np.uint64(40) | pair >> np.uint64(24))
        again = owned[1:][owned[1:] == owned[:-1]] >> np.uint64(40)
        repeated = np.bincount(again.astype(np.int64), minlength=len(repeated))
    return Ngrams(ids, at, codes, starts, pairs, repeated)


def bags(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different n-grams of each text and the share of each."""
    grams = text_ngrams(texts, bits)
    for lo, hi, repeated in zip(grams.text_starts, grams.text_starts[1:], grams.repeated, strict=False):
        codes, pairs = grams.codes[lo:hi], grams.pairs[lo:hi]
        ids = grams.of_words[gather_runs(grams.word_starts[codes], np.diff(grams.word_starts)[codes])]
        shared = np.repeat([END, REPEATED], [1, repeated])
        found, uses = np.unique(np.concatenate([shared, ids, pairs[pairs >= 0]]), return_counts=True)
        yield found, uses / uses.sum()


@dataclass
class QualityModel:
    """What each n-gram adds to the score of each class, when averaged over a text."""

    bits: int
    classes: list[int]
    parts: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        grams = text_ngrams(texts, self.bits)

        def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])[starts], axis=0)

        # The last column counts n-grams.
        parts = np.column_stack([self.parts, np.ones(len(self.parts))])
        each = sums(parts[grams.of_words], grams.word_starts)[grams.codes]
        each += np.where(grams.pairs[:, None] >= 0, parts[grams.pairs], 0)
        total = sums(each, grams.text_starts) + grams.repeated[:, None] * parts[REPEATED] + parts[END]
        logits = total[:, :-1] / total[:, -1:]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], bits: int, width: int = 8, rounds: int = 5, rate: float = 0.5
) -> QualityModel:
    """Descend one text at a time, in a new order each round, with a rate that falls to zero."""
    classes = sorted(set(labels))
    draw = np.random.default_rng(0)
    vectors = draw.uniform(-1 / width, 1 / width, (1 << bits, width)).astype(np.float32)
    layer = np.zeros((width, len(classes)), np.float32)
    wanted = np.searchsorted(classes, labels)
    steps = rounds * len(examples)
    for step, i in enumerate(k for _ in range(rounds) for k in draw.permutation(len(examples))):
        ids, shares = examples[i]
        text = shares @ vectors[ids]
        logits = text @ layer
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[wanted[i]] -= 1
        error *= rate * (1 - step / steps)
        back = layer @ error
        layer -= np.outer(text, error)
        vectors[ids] -= np.outer(shares, back)
    return QualityModel(bits, classes, vectors @ layer)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", rows: int = 4_000, bits: int = 17
) -> QualityModel:
    """Learn from up to ``rows`` labelled texts, chosen by a hash of their key.

    Tasks turn texts into n-gram numbers; only those of the chosen rows reach
    the driver. Rows with a null key or label are not learned from. Of several
    rows with one key, any one is. Without labelled texts every score is 0.
    """
    limit_batches(docs.sparkSession)
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).dropna()
    known = known.dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in sliced(batches, 2):
            found = list(bags(piece.column(2), bits))
            ids = pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary())
            shares = pa.array([s.astype(np.float32).tobytes() for _, s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), ids, shares], names=["key", "label", "ids", "shares"])

    # At most ``rows`` labels are sent to all tasks.
    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(known), "key")
    schema = chosen.select("key", "label").schema.add("ids", "binary").add("shares", "binary")
    counted = chosen.select("key", "label", "text").mapInArrow(count, schema).dropDuplicates(["key"]).toArrow().sort_by("key")
    if not counted.num_rows:
        return QualityModel(1, [0], np.zeros((2, 1)))
    examples = [
        (np.frombuffer(i, np.int32), np.frombuffer(s, np.float32))
        for i, s in zip(counted["ids"].to_pylist(), counted["shares"].to_pylist(), strict=True)
    ]
    return fit(examples, counted["label"].to_pylist(), bits)


def score(docs: DataFrame, model: QualityModel, wanted: int = 1, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score``, the probability of the ``wanted`` class: 0 if no labelled text had it.

    A null text counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        model = shared.value

        def run(texts: pa.Array) -> list[pa.Array]:
            if wanted not in model.classes:
                return [pa.array(np.zeros(len(texts)))]
            return [pa.array(model.probabilities(texts)[:, model.classes.index(wanted)])]

        return run

    return append_columns(docs, text, docs.columns if keep is None else keep, "score double", make)
