"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Texts are reduced to lower-case words of letters and digits. Every run of ten
consecutive words of a benchmark item is a pattern (a shorter item is one
pattern as a whole). The automaton holds the patterns of all items and passes
over each document once; word positions map matches back to the original text.
A benchmark too large for one automaton is dealt into blocks. Each block has its
own pass over the documents, and what the passes find is merged per document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loopline.llm.batches import append_columns
from loopline.llm.work import written

# Benchmark text that one automaton may hold, in characters. Each Python worker
# builds its own, at about 400 bytes a character.
MAX_BENCHMARK_CHARS = 1_500_000

_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Bytes of words as they are, capitals in lower case, everything else a space.
_PLAIN = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256)
)


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text in UTF-8; letters beyond ASCII stay as they are."""
    return (text or "").encode().translate(_PLAIN).split()


class PassageFinder:
    """Finds runs of benchmark words in texts."""

    def __init__(self, items: list[tuple[object, str | None]], window: int) -> None:
        """``items`` are (id, text) pairs; items without words never match."""
        owners: dict[str, set[int]] = {}
        lengths: dict[str, int] = {}
        self.ids = [item for item, _ in items]
        for i, (_, text) in enumerate(items):
            words = normal_words(text)
            for k in range(max(len(words) - window + 1, 1) if words else 0):
                run = words[k : k + window]
                pattern = f" {b' '.join(run).decode('latin-1')} "
                owners.setdefault(pattern, set()).add(i)
                lengths[pattern] = len(run)
        self.automaton = ahocorasick.Automaton()
        for pattern, found in owners.items():
            self.automaton.add_word(pattern, (lengths[pattern], tuple(found)))
        if owners:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, np.ndarray, set[int]]:
        """Number of words, which of them lie in a passage, and the items found."""
        words = normal_words(text)
        none = np.zeros(0, bool)
        if not words or not len(self.automaton):
            return len(words), none, set()
        line = b" " + b" ".join(words) + b" "
        matches = list(self.automaton.iter(line.decode("latin-1")))
        if not matches:
            return len(words), none, set()
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        ends = np.searchsorted(gaps, [end for end, _ in matches])
        lengths = np.array([length for _, (length, _) in matches])
        edge = np.bincount(ends - lengths, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
        return len(words), np.cumsum(edge[:-1]) > 0, {i for _, (_, found) in matches for i in found}

    def spans(self, text: str, hit: np.ndarray) -> list[dict[str, int]]:
        """Passages as character and word positions in the original text, ends exclusive."""
        if not hit.any():
            return []
        places = np.fromiter((at for m in _WORD.finditer(text) for at in m.span()), np.int64).reshape(-1, 2)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        first, last = edges[::2], edges[1::2]
        found = zip(first.tolist(), last.tolist(), places[first, 0].tolist(), places[last - 1, 1].tolist(), strict=True)
        return [{"first": f, "last": n, "start": a, "end": b} for f, n, a, b in found]


_built: dict[tuple[Broadcast, int], PassageFinder] = {}


def finder(items: Broadcast, window: int) -> PassageFinder:
    """The automaton, built once in each Python worker; the one before it is let go first."""
    if (items, window) not in _built:
        _built.clear()
        _built[items, window] = PassageFinder(items.value, window)
    return _built[items, window]


def dealt(items: Iterable[tuple[object, str]], window: int, limit: int) -> Iterator[list[tuple[object, str]]]:
    """Items in blocks of about ``limit`` characters at most.

    A longer item is cut into parts that share ``window`` - 1 words, so that
    each run of ``window`` words lies in one of them.
    """
    block, size = [], 0
    for item, text in items:
        parts = [text]
        if len(text) > limit:
            parts, part, length = [], [], 0
            for word in normal_words(text):
                if len(part) >= window and length + len(word) >= limit:
                    parts.append(b" ".join(part).decode())
                    part = part[len(part) - window + 1 :]
                    length = sum(len(w) + 1 for w in part)
                part.append(word)
                length += len(word) + 1
            parts.append(b" ".join(part).decode())
        for part in parts:
            if block and size + len(part) >= limit:
                yield block
                block, size = [], 0
            block.append((item, part))
            size += len(part) + 1
    if block:
        yield block


def search(docs: DataFrame, items: list[tuple[object, str]], window: int, text: str, keep: list[str], item: str, span: str) -> DataFrame:
    """One pass over the documents; ``item`` and ``span`` are the types of what it lists."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    fields = f"n_words long, n_hit long, items array<{item}>, passages array<{span}>"
    kinds = [to_arrow_type(f.dataType) for f in StructType.fromDDL(fields)]

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        search = finder(shared, window)

        def run(texts: pa.Array) -> list[pa.Array]:
            counts, hits, found, spans = [], [], [], []
            for text in texts.to_numpy(zero_copy_only=False):
                n, hit, which = search.find(text)
                counts.append(n)
                hits.append(int(hit.sum()))
                found.append([search.ids[i] for i in sorted(which)])
                spans.append(search.spans(text, hit) if which else [])
            return [pa.array(values, kind) for values, kind in zip((counts, hits, found, spans), kinds, strict=True)]

        return run

    return append_columns(docs, text, keep, fields, make)


def united(runs: Column) -> Column:
    """Runs of words from several passes, with those that touch or overlap made one."""

    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(
            last["first"].alias("first"),
            F.greatest(last["last"], run["last"]).alias("last"),
            last["start"].alias("start"),
            F.greatest(last["end"], run["end"]).alias("end"),
        )
        joins = (F.size(done) > 0) & (run["first"] <= last["last"])
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.sort_array(runs), F.filter(runs, lambda _: F.lit(False)), add)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append ``n_words``, ``n_hit``, ``items`` and ``passages`` to documents.

    ``n_hit`` counts words inside benchmark passages, ``items`` lists the items
    with a passage in the text, and ``passages`` gives merged character spans.
    Null texts have no words; null or repeated items are looked for as given.
    The benchmark is sent to every executor, so its text is measured first; a
    large one goes there block by block.
    """
    keep = docs.columns if keep is None else keep
    rows = benchmark.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").alias("text"))
    size = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    items = [(r["item"], r["text"]) for r in rows.filter("text IS NOT NULL").collect()]
    kind = "string" if rows.schema["item"].dataType.typeName() == "string" else "long"
    if size <= MAX_BENCHMARK_CHARS:
        return search(docs, items, window, text, keep, kind, "struct<start:int,end:int>")

    new = ("n_words", "n_hit", "items", "passages")
    kept = [c for c in keep if c not in new]
    given = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text"), F.monotonically_increasing_id().alias("__row"))
    given = written(given, "passage-documents")
    found = None
    numbered = (((i, name), words) for i, (name, words) in enumerate(items))
    for block in dealt(numbered, window, MAX_BENCHMARK_CHARS):
        one = search(given, block, window, "__text", ["__row"], f"struct<at:long,item:{kind}>", "struct<first:int,last:int,start:int,end:int>")
        # The first pass has every document, for its number of words.
        one = written(one if found is None else one.filter("n_hit > 0"), "passages")
        found = one if found is None else found.unionAll(one)
    merged = found.groupBy("__row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        united(F.flatten(F.collect_list("passages"))).alias("passages"),
    )
    return given.join(merged, "__row").select(
        *[F.col(f"`{c}`") for c in kept],
        "n_words",
        F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"]).alias("n_hit"),
        F.transform("items", lambda i: i["item"]).alias("items"),
        F.transform("passages", lambda p: F.struct(p["start"], p["end"])).alias("passages"),
    )
