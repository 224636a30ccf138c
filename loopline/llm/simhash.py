"""SimHash near-duplicates, joined through binary tries of fingerprints.

A 64-bit fingerprint takes each bit by majority over the hashes of a text's
word shingles. Two fingerprints link when few bits differ. The join walks a
binary trie against itself: it follows pairs of nodes down together, adds up
the bits in which their branches differ, and drops a pair once the sum exceeds
the limit, or once all below it is known to be connected.

With d bits allowed to differ, two fingerprints agree in at least two of d + 2
bit blocks. Spark therefore deals fingerprints out by the values of every two
blocks, and every group is a trie of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.llm.batches import append_columns
from loopline.llm.components import connected_components, with_least
from loopline.llm.work import written, written_alone

HASH_SEED = 42
# Larger groups are split into chunks, each pair of which is joined in a task of its own.
CHUNK = 20_000
_PAIRS_AT_ONCE = 400_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of each bit over the shingles' XXH64; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``simhash``, the fingerprint as a signed 64-bit number."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def run(texts: pa.Array) -> list[pa.Array]:
            found = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]

        return run

    return append_columns(docs, text, docs.columns if keep is None else keep, "simhash long", make)


class TrieJoin:
    """Links within groups of fingerprints; ``root`` ends as the first member of each one's component."""

    def __init__(self, group: np.ndarray, prints: np.ndarray, limit: int) -> None:
        """``group`` and unsigned ``prints`` are sorted by group, then fingerprint."""
        self.prints, self.limit = prints, limit
        self.root = np.arange(len(prints))
        self.ones: dict[int, np.ndarray] = {}
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        whole = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)])
        waiting = [(0, whole[:, whole[1] - whole[0] > 1])]
        while waiting:
            depth, pairs = waiting.pop()
            if pairs.shape[1] > _PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            pairs = self.settle(self.unconnected(pairs))
            if depth < 64 and pairs.shape[1]:
                waiting.append((depth + 1, self.descend(pairs, depth)))

    def unconnected(self, pairs: np.ndarray) -> np.ndarray:
        """Without node pairs whose fingerprints all belong to one component already."""
        change = np.cumsum(np.diff(self.root, prepend=0) != 0)
        a, a_end, b, b_end, _ = pairs
        one = (change[a] == change[a_end - 1]) & (change[b] == change[b_end - 1]) & (self.root[a] == self.root[b])
        return pairs[:, ~one | ((a == b) & (a_end - a > 1) & ~one)]

    def settle(self, pairs: np.ndarray) -> np.ndarray:
        """Compare pairs of single fingerprints outright; the rest remain."""
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(self.prints[a] ^ self.prints[b]) <= self.limit
        self.connect(a[near], b[near])
        return pairs[:, ~single]

    def descend(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        """Child pairs whose branches so far differ in no more bits than allowed."""
        if depth not in self.ones:
            bit = (self.prints >> np.uint64(63 - depth)) & np.uint64(1)
            self.ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        ones = self.ones[depth]
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = (a == b) & (a_end == b_end)
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = children
        alone = (a == b) & (a_end - a == 1)
        return children[:, (a < a_end) & (b < b_end) & (differ <= self.limit) & ~alone]

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of linked fingerprints, the smallest index leading."""
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def whole_groups(batches: Iterator[pa.RecordBatch], least: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group numbers and fingerprints of whole groups, ``least`` rows or more at a time.

    Rows come sorted by their group columns, the fingerprint last.
    """
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = [np.asarray(c) for c in table.columns[:-1]]
        new = np.any([np.diff(k, prepend=k[:1]) != 0 for k in keys], axis=0)
        return np.cumsum(new), np.asarray(table.columns[-1]).view(np.uint64)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= least:
            table = pa.Table.from_batches(held).combine_chunks()
            group, prints = numbered(table)
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield group[:cut], prints[:cut]
            held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield numbered(pa.Table.from_batches(held).combine_chunks())


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a`` - ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column of different fingerprints. A group gives at most
    one edge for each of its members, however many pairs link.
    """
    prints = prints.toDF("simhash")
    cuts = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    signed = [(one | two) - (((one | two) >> 63) << 64) for one, two in combinations(masks, 2)]
    blocks = [
        F.struct(F.lit(i).alias("block"), F.col("simhash").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
        for i, mask in enumerate(signed)
    ]
    keyed = prints.select("simhash", F.inline(F.array(*blocks)))
    large = keyed.groupBy("block", "value").count().filter(F.col("count") > CHUNK)
    large = large.select("block", "value", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    dealt = keyed.join(large, ["block", "value"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    group = ["block", "value", "one", "two"]
    dealt = dealt.select("block", "value", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "simhash")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, prints in whole_groups(batches):
            order = np.lexsort((prints, group))
            group, prints = group[order], prints[order]
            root = TrieJoin(group, prints, max_distance).root
            linked = np.flatnonzero(root != np.arange(len(root)))
            ends = [pa.array(prints[x].view(np.int64)) for x in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``simhash`` and ``component_id``, the smallest key that links lead to.

    Texts without words, null ones included, have fingerprint 0 and link like
    any other. Rows with equal keys are kept as they are.
    """

    def grouped() -> DataFrame:
        given = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
        prints = written(with_fingerprints(given, shingle_words, keep=["key"]), "fingerprints")
        first = written(prints.groupBy("simhash").agg(F.min("key").alias("first")), "distinct-fingerprints")
        parts = connected_components(near_links(first.select("simhash"), max_distance))
        # Only fingerprints with neighbours are in parts; the others lead their own component.
        members = first.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left")
        members = members.select("simhash", F.coalesce("component", "simhash").alias("a"), F.col("first").alias("b"))
        each = with_least(members).select("simhash", F.col("m").alias("component_id"))
        return prints.join(each, "simhash").select(F.col("key").alias(key), "simhash", "component_id")

    return written_alone(docs.sparkSession, grouped, "near-duplicates")
