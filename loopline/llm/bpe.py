"""Byte-pair encoding and decoding with a vocabulary that marks word ends.

Encoding keeps a segment tree over the ranks of adjacent symbol pairs. Its root
is the leftmost pair of lowest rank; that pair is merged, the three leaves it
touches are updated in logarithmic time, and this repeats until the root holds
no mergeable pair. The trees of many words stand side by side in one numpy
array, so a step merges one pair in each of thousands of words at once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from loopline.llm.batches import append_columns, code_words, gather_runs

# Encoded words a Python worker remembers; when full it keeps those of the last texts.
REMEMBERED_WORDS = 200_000

# White space as the vocabulary's normaliser sees it: unlike str.split, without U+001C to U+001F.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Letters that stay single letters when composed and lower-cased (unlike U+0130).
_PLAIN_LETTER = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]"
_NO_PAIR = np.iinfo(np.int64).max
_CELLS = 1 << 16  # tree leaves merged side by side, few enough to stay in a core's cache


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [shown[b] for b in range(256)]


class WordPieces:
    """What a tokenizer file says about cutting text into words and naming ids."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or not spec["model"].get("end_of_word_suffix"):
            raise ValueError("needs a lower-casing BPE vocabulary with word ends")
        if spec["decoder"] is not None:
            raise ValueError("needs a vocabulary whose tokens are decoded as they are")
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.word_end: str = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = [""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def cut(self, chunk: str) -> list[str | int]:
        """Lower-cased words of a chunk of text; a special token comes as its id."""
        whole = lowered(chunk)
        if whole.isalpha():  # composing and lower-casing can turn a letter into a letter and a mark
            return [whole]
        out: list[str | int] = []
        for part in self.special_pattern.split(chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                out.append(self.special[part])
            else:
                out += self.pattern.findall(lowered(part))
        return out


def lowered(text: str) -> str:
    """Composed and lower-cased letter by letter; str.lower alone treats a final sigma apart."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


class SegmentTreeMerger:
    """Merges the symbols of whole words by rank, many words at a time."""

    def __init__(self, pieces: WordPieces) -> None:
        vocab, end = pieces.vocab, pieces.word_end
        shown = byte_alphabet()
        self.inner = np.array([vocab[c] for c in shown], np.int64)
        self.last = np.array([vocab[c + end] for c in shown], np.int64)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in pieces.merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pieces.merges], np.int64)
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of symbol pairs as one sortable number."""
        key = (left << 32) | right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[found] == key, self.order[found] * width + at, _NO_PAIR)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols`` (width a power of two); merged-away places become -1."""
        n, width = symbols.shape
        places = np.arange(width)
        inside = places < lengths[:, None]
        symbols = np.where(inside, symbols, -1)
        following = np.full((n, width + 1), width)
        following[:, :-1] = np.where(places + 1 < lengths[:, None], places + 1, width)
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        tree = np.full((n, 2 * width), _NO_PAIR)
        paired = inside[:, 1:]
        rows, cols = np.nonzero(paired)
        tree[rows, width + cols] = self.leaves(symbols[rows, cols], symbols[rows, cols + 1], cols, width)
        level = width
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        rows = np.arange(n)
        while True:
            root = tree[rows, 1]
            live = root < _NO_PAIR
            rows, root = rows[live], root[live]
            if not len(rows):
                return symbols
            at, gone = root % width, following[rows, root % width]
            after, ahead = following[rows, gone], before[rows, at]
            symbols[rows, at] = self.merged[root // width]
            symbols[rows, gone] = -1
            following[rows, at] = after
            before[rows, after] = at
            tree[rows, width + gone] = _NO_PAIR
            tree[rows, width + at] = _NO_PAIR
            ok = after < width
            r, a = rows[ok], at[ok]
            tree[r, width + a] = self.leaves(symbols[r, a], symbols[r, after[ok]], a, width)
            ok = ahead >= 0
            r, a = rows[ok], ahead[ok]
            tree[r, width + a] = self.leaves(symbols[r, a], symbols[r, at[ok]], a, width)
            r = np.concatenate([rows, rows, r])
            node = (width + np.concatenate([gone, at, a])) // 2
            while node[0]:
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
                node = node // 2

    def __call__(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        flat, starts = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths
        width_bits = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        out: list[bytes] = [b""] * len(words)
        for bits in np.unique(width_bits):
            width, group = 1 << int(bits), np.flatnonzero(width_bits == bits)
            step = max(1, _CELLS // width)
            for lo in range(0, len(group), step):
                pick = group[lo : lo + step]
                size = lengths[pick]
                read = np.minimum(starts[pick][:, None] + np.arange(width), len(flat) - 1)
                symbols = self.inner[flat[read]]
                symbols[np.arange(len(pick)), size - 1] = self.last[flat[starts[pick] + size - 1]]
                symbols = self.merge(symbols, size)
                left = symbols >= 0
                ids, ends = symbols[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(1))
                begin = 0
                for i, end in zip(pick.tolist(), ends.tolist(), strict=True):
                    out[i], begin = ids[begin:end], end
        return out


class TextEncoder:
    """Encodes Arrow text batches word by word and remembers words it has met.

    ``encode_words`` maps a list of different words to their ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, pieces: WordPieces, encode_words: Callable[[list[str]], list[bytes]]) -> None:
        self.pieces, self.encode_words = pieces, encode_words
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks of text that hold no ASCII white space."""
        cut = [
            self.pieces.cut(c) if c.isascii() or c.isalpha() else [w for part in _SPACE.split(c) for w in self.pieces.cut(part)]
            for c in chunks
        ]
        words = list(dict.fromkeys(w for c in cut for w in c if isinstance(w, str)))
        ids = dict(zip(words, self.encode_words(words), strict=True)) if words else {}
        for chunk, parts in zip(chunks, cut, strict=True):
            self.known[chunk] = b"".join(
                ids[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in parts
            )

    def loosened(self, texts: pa.Array) -> pa.Array:
        """The same words in fewer spellings: lower case, and a comma or full stop apart from its word."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        return pc.replace_substring_regex(texts, rf"({_PLAIN_LETTER})([.,])(\s)", r"\1 \2\3")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text's ids start (one more at the end)."""
        coded = code_words(self.loosened(pc.fill_null(texts, "")))
        words = coded.words.to_numpy(zero_copy_only=False).tolist()
        self.learn([w for w in words if w not in self.known])
        ids = [self.known[w] for w in words]
        if len(self.known) > REMEMBERED_WORDS:
            often = np.bincount(coded.codes, minlength=len(words)) > 1
            self.known = {"": b""} | {words[i]: ids[i] for i in np.flatnonzero(often)}
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        lengths = sizes[coded.codes]
        tokens = pool[gather_runs(first[coded.codes], lengths)]
        return tokens, np.concatenate([[0], np.cumsum(lengths)])[coded.starts]


@lru_cache(maxsize=2)
def segment_tree_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    pieces = WordPieces(tokenizer_json)
    return TextEncoder(pieces, SegmentTreeMerger(pieces))


@lru_cache(maxsize=2)
def token_table(tokenizer_json: str) -> pa.Array:
    """Token strings by id."""
    return pa.array(WordPieces(tokenizer_json).tokens)


def binary_ids(tokens: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value of little-endian unsigned 32-bit ids for each text."""
    offsets = (4 * starts).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(tokens))]
    )


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``ids``: the token ids of each whole text, little-endian unsigned 32-bit.

    Special tokens written in a text become their ids, and none are added. A
    null or empty text has no ids. The driver reads the tokenizer file and
    broadcasts it; its size does not depend on the data.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = segment_tree_encoder(spec.value)
        return lambda texts: [binary_ids(*encoder(texts))]

    return append_columns(docs, text, docs.columns if keep is None else keep, "ids binary", make)


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Append ``decoded``: the token strings of ``ids``, special tokens included, joined by spaces.

    Null or empty ids give an empty text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = encoded.sparkSession.sparkContext.broadcast(f.read())

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        tokens = token_table(spec.value)

        def run(column: pa.Array) -> list[pa.Array]:
            column = pc.fill_null(column, b"")
            sizes = np.asarray(pc.binary_length(column), dtype=np.int64) // 4
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = np.frombuffer(b"".join(column.to_pylist()), "<u4")
            return [pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(pa.array(flat))), " ")]

        return run

    return append_columns(encoded, ids, encoded.columns if keep is None else keep, "decoded string", make)
