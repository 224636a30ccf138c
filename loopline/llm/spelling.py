"""Groups of spelling variants: words one edit apart, the rarer led by the more frequent.

Letters are first reduced to a few symbols. Words one edit apart then have
reduced words that are equal or one edit apart, and over so small an alphabet
all one-edit neighbours of a reduced word can be listed. The lists are joined
with the reduced vocabulary, and every pair of words found through them is
verified on the original spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.llm.batches import code_words, limit_batches, sliced
from loopline.llm.work import discard, written

SYMBOLS = 6
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Neighbours listed at a time, unless one word has more.
_LISTED_AT_ONCE = 500_000


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for every byte outside runs of letters.

    Letters are A-Z, a-z and U+00C0 to U+00FF. A null text becomes an empty one.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    texts = pa.concat_arrays([texts, pa.array([], pa.large_string())])
    _, offsets, data = texts.buffers()
    letters = np.frombuffer(data or b"", np.uint8).copy()
    # In UTF-8 the letters beyond a-z are C3 and one byte from 80 to BF.
    lead = letters == 0xC3
    kept = lead | ((letters >= 97) & (letters <= 122))
    kept[1:] |= lead[:-1] & (letters[1:] < 0xC0)
    letters[~kept] = 32
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(letters.tobytes()), offset=texts.offset)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its uses in all texts. Words are runs of letters; a null text has none."""
    limit_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in sliced(batches, 0):
            coded = code_words(letters_only(piece.column(0)))
            uses = np.bincount(coded.codes, minlength=len(coded.words))
            yield pa.RecordBatch.from_arrays([coded.words.cast(pa.string()), pa.array(uses)], names=["word", "n"])

    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, n long")
    return counts.filter("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, and their reduced words as rows of symbols from 1 up."""
    lengths = np.asarray(pc.utf8_length(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, _LISTED_AT_ONCE // (2 * SYMBOLS * int(length)))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            points = np.frombuffer("".join(words.take(pa.array(part)).to_pylist()).encode("utf-32-le"), np.uint32)
            symbols = (points.astype(np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(13)) % np.uint64(SYMBOLS)
            yield part, symbols.reshape(len(part), -1) + np.uint64(1)


def word_codes(symbols: np.ndarray) -> np.ndarray:
    """A number for each reduced word: its symbols times a power for each place, summed."""
    return (symbols * np.cumprod(np.full(symbols.shape[1], _BASE))).sum(1, dtype=np.uint64)


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Codes of each reduced word and of all its one-edit neighbours, some of them repeated.

    The code of an edited word follows from sums over the parts before and after the edit.
    """
    rows, length = symbols.shape
    powers = np.cumprod(np.full(length + 1, _BASE))
    nothing = np.zeros((rows, 1), np.uint64)
    # Codes of the first k symbols, and of the rest in their place, one place earlier and one later.
    before = np.hstack([nothing, np.cumsum(symbols * powers[:length], axis=1, dtype=np.uint64)])
    after = before[:, -1:] - before
    earlier = np.hstack([nothing, np.cumsum(symbols[:, 1:] * powers[: length - 1], axis=1, dtype=np.uint64)])
    earlier = earlier[:, -1:] - earlier
    later = np.hstack([nothing, np.cumsum(symbols * powers[1:], axis=1, dtype=np.uint64)])
    later = later[:, -1:] - later
    found = [before[:, -1:], before[:, :-1] + earlier]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        found += [before[:, :-1] + symbol * powers[:length] + after[:, 1:], before + symbol * powers + later]
    return np.hstack(found)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words of the vocabulary that are one edit apart.

    ``words`` has different words in ``word`` and their uses in ``n``.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty(batch.num_rows, np.uint64)
            for rows, symbols in reduced(batch.column(0)):
                codes[rows] = word_codes(symbols)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], names=["word", "n", "code"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, symbols in reduced(batch.column(0)):
                near = np.sort(neighbourhood(symbols), axis=1)
                new = np.hstack([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]])
                own = np.repeat(word_codes(symbols), new.sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (own, near[new])], names=["code", "near_code"])

    coded = written(words.select("word", "n").mapInArrow(code, "word string, n long, code long"), "reduced")
    vocabulary = coded.groupBy("code").agg(F.min("word").alias("word"))
    around = vocabulary.select("word").mapInArrow(surround, "code long, near_code long")
    met = around.join(vocabulary.select(F.col("code").alias("near_code")), "near_code")
    other = coded.toDF("near", "near_n", "near_code")
    same = (met["near_code"] == other["near_code"]) & (F.levenshtein("word", "near", 1) == 1)
    return coded.join(met, "code").join(other, same).select("word", "n", "near", "near_n")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word's preferred form and the root of its group.

    ``form`` is the most frequent word one edit apart (ties: the first in
    code-point order), if it is at least ``times`` (2 or more) as frequent as
    the word; else null. ``root`` is where following forms ends, the word itself
    without one. ``n_near`` counts the words one edit apart. ``words`` has
    different words in ``word`` and their uses in ``n``; an empty table gives an
    empty result.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = -F.col("best.n") >= times * F.col("n")
    formed = written(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # Every round doubles the steps taken. Uses at least double with each step, so few rounds are needed.
    steps = written(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        before, steps = steps, written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(before)
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
