"""Language identification: naive Bayes over hashed character n-grams.

Each white-space separated word, with a space on either side, gives its
n-grams of two to four letters. The log-probabilities of the hashed n-grams per
language form one matrix, which is broadcast; a text scores the sum over its
words, so that each different word of a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.llm.batches import CodedWords, append_columns, code_words, limit_batches, sliced

BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
UNDETERMINED = "und"
# Different words whose n-grams are held in memory together.
WORDS_AT_ONCE = 20_000
# The matrix sent to executors has a column for each language.
MAX_LANGUAGES = 500


def hashed_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the words, and the index of its word."""
    letters = np.frombuffer((" " + " ".join(words) + " ").lower().encode("utf-32-le"), np.uint32)
    gap = letters == 32
    word = np.cumsum(gap) - 1
    buckets, owners = [], []
    for n in ORDERS:
        size = len(letters) - n + 1
        if size <= 0:
            continue
        mixed, inner = np.full(size, n, np.uint32), np.zeros(size, bool)
        for k in range(n):
            mixed = (mixed ^ letters[k : size + k]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if 0 < k < n - 1:
                inner |= gap[k : size + k]
        whole = ~inner & ~(gap[:size] & gap[n - 1 :] if n == 2 else np.zeros(size, bool))
        buckets.append(mixed[whole] % BUCKETS)
        owners.append(word[:size][whole])
    if not buckets:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(buckets).astype(np.int64), np.minimum(np.concatenate(owners), max(len(words) - 1, 0))


def word_list(coded: CodedWords) -> list[str]:
    return coded.words.to_numpy(zero_copy_only=False).tolist()


@dataclass
class LanguageModel:
    """Languages in order, and their n-gram log-probabilities (a row for each bucket)."""

    languages: list[str]
    log_probability: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood of each text (rows) in each language (columns)."""
        coded = code_words(texts)
        words = word_list(coded)
        each = np.empty((len(self.languages), len(words)))
        for lo in range(0, len(words), WORDS_AT_ONCE):
            part = words[lo : lo + WORDS_AT_ONCE]
            bucket, word = hashed_ngrams(part)
            for k in range(len(self.languages)):
                each[k, lo : lo + len(part)] = np.bincount(word, self.log_probability[bucket, k], len(part))
        out = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            out[:, k] = np.diff(np.concatenate([[0], np.cumsum(each[k][coded.codes])])[coded.starts])
        return out

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Most likely language of each text and its probability among those known."""
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False))
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))
        scores = self.scores(texts)
        best = scores.argmax(1)
        share = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        names = pa.array([*self.languages, UNDETERMINED])
        return names.take(pa.array(np.where(lettered, best, len(self.languages)))), pa.array(np.where(lettered, share, 0.0))


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    rows_per_language: int = 4_000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit the model on labelled rows, about ``rows_per_language`` of each language.

    Rows are chosen by a hash of ``key``, evenly over the whole table. Rows
    without text or label are left out; with no labelled rows at all, the model
    knows no language and calls every text undetermined.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.select(
        F.col(f"`{lang}`").alias("lang"),
        F.col(f"`{text}`").alias("text"),
        (F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit(7)), F.lit(1 << 20)) / (1 << 20)).alias("draw"),
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    languages = sorted(sizes)
    position = {name: i for i, name in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS))
        for piece in sliced(batches, 1):
            coded = code_words(piece.column(1))
            bucket, word = hashed_ngrams(word_list(coded))
            own = np.array([position[x] for x in piece.column(0).to_pylist()])
            owner = np.repeat(own, np.diff(coded.starts))
            for k in np.unique(own):
                uses = np.bincount(coded.codes[owner == k], minlength=len(coded.words))
                total[k] += np.bincount(bucket, uses[word], BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["cell", "uses"])

    chosen = rows.filter(F.col("draw") < share[F.col("lang")]).select("lang", "text")
    # At most BUCKETS rows for each language reach the driver.
    cells = chosen.mapInArrow(count, "cell long, uses double").groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.full(len(languages) * BUCKETS, smoothing)
    uses[np.asarray(cells["cell"])] += np.asarray(cells["uses"])
    uses = uses.reshape(len(languages), BUCKETS)
    return LanguageModel(languages, np.log(uses / uses.sum(1, keepdims=True)).T.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred`` and ``score``, the probability of that language among those known.

    A null text, or one without a letter, is ``und`` with score 0. Of equally
    likely languages the first in alphabetical order is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: list(shared.value.predict(texts))

    return append_columns(docs, text, docs.columns if keep is None else keep, "lang_pred string, score double", make)
