"""Masked pseudo-likelihood of documents under a small bidirectional network.

Texts are sequences of tokens: the most frequent words of the corpus as they
are, and all other words spelled in pieces of one to five bytes, so that no two
words look alike. Every token is hidden in turn and predicted from the two
tokens on either side. The network sums an embedding for each of the four
places, applies tanh and two softmax levels: the group of the token, then the
token within its group. A document's score is the sum of the log-probabilities
of its tokens.

Pieces and the network's starting point come from the counts of all words of the
corpus. Each task trains the network on every word of the documents it holds,
and the weights of all tasks are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopline.llm.batches import append_columns, code_words, gather_runs, limit_batches, sliced
from loopline.llm.work import written

PLACES = (-2, -1, 1, 2)
LONGEST_PIECE = 5
GROUP = 64
LIMIT = 4
LOG2_E = float(np.log2(np.e))
_SCORED_AT_ONCE = 16384
# Tokens whose odds are computed together, few enough to stay in a core's cache.
_RUN = 512
# Bytes of packed token ids that a task handles at a time; a longer text is handled whole.
_TOKEN_BYTES = 1_000_000


@dataclass
class Vocabulary:
    """Frequent words by id, then ``pieces`` of all other words, then one id for text edges.

    A piece at the start of a word begins with a space. Every single byte is a
    piece, so any word can be spelled. ``uses`` counts each token in the corpus.
    """

    words: list[str]
    pieces: list[bytes]
    uses: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def edge(self) -> int:
        return len(self.words) + len(self.pieces)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned integer that holds every id."""
        return np.min_scalar_type(self.edge)

    @cached_property
    def speller(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces, len(self.words)):
            automaton.add_word(piece.decode("latin-1"), i)
        automaton.make_automaton()
        return automaton

    def frequent(self, words: pa.Array) -> np.ndarray:
        """Id of each frequent word, -1 for the others."""
        return np.asarray(pc.fill_null(pc.index_in(words, pa.array(self.words, pa.string())), -1))

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words end to end, and where each word starts (one more at the end)."""
        known = self.frequent(words)
        rare = words.filter(pa.array(known < 0))
        letters = joined(rare).decode("latin-1")
        pieces = np.fromiter(map(itemgetter(1), self.speller.iter_long(letters)), np.int64) if letters else np.zeros(0, np.int64)
        first = np.array([p[:1] == b" " for p in self.pieces])[pieces - len(self.words)]
        lengths = np.ones(len(words), np.int64)
        lengths[known < 0] = np.diff(np.append(np.flatnonzero(first), len(pieces)))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.empty(starts[-1], np.int64)
        ids[np.repeat(known < 0, lengths)] = pieces
        ids[starts[:-1][known >= 0]] = known[known >= 0]
        return ids, starts

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of the texts end to end, where each text starts (one more at the end), and
        the number of words of each text."""
        coded = code_words(pc.ascii_lower(texts))
        words = coded.words.cast(pa.string())
        spelled, at = self.spell(words)
        lengths = np.where(np.asarray(pc.binary_length(words)) > 0, np.diff(at), 0)[coded.codes]
        ids = spelled[gather_runs(at[coded.codes], lengths)]
        starts = np.concatenate([[0], np.cumsum(lengths)])[coded.starts]
        return ids, starts, np.diff(np.concatenate([[0], np.cumsum(lengths > 0)])[coded.starts])


def joined(words: pa.Array) -> bytes:
    """The words' bytes with a space before each."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.binary()))
    return b" " + pc.binary_join(whole, b" ")[0].as_py() if len(words) else b""


def windows(ids: np.ndarray, starts: np.ndarray, edge: int) -> np.ndarray:
    """The token at each of PLACES around every token; ``edge`` beyond the ends of a text."""
    out = np.full((len(PLACES), len(ids)), edge)
    first, last = starts[:-1], starts[1:] - 1
    for near, place in zip(out, PLACES, strict=True):
        if place < 0:
            near[-place:] = ids[:place]
        else:
            near[:-place] = ids[place:]
        # The shift also brought tokens of the neighbouring texts.
        for step in range(abs(place)):
            at = first + step if place < 0 else last - step
            near[at[(first <= at) & (at <= last)]] = edge
    return out


def by_token(ids: np.ndarray, most: int) -> np.ndarray:
    """An order that puts equal ids side by side, in ascending order."""
    return np.argsort(ids.astype(np.min_scalar_type(most)), kind="stable")


def odds(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """exp(weights @ inputs), by powers of two, which numpy computes faster."""
    out = (weights * LOG2_E) @ inputs
    return np.exp2(out, out=out)


def sum_by_token(ids: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    """Set ``out[i, j]`` to the sum of ``rows[j]`` where the id is i."""
    for j, row in enumerate(rows):
        out[:, j] = np.bincount(ids, row, len(out))


class WindowNetwork:
    """Weights of the network as one flat array, with views of its parts.

    The output layers' last column belongs to a constant input. Their other
    weights stay within LIMIT, so that no exponential overflows.
    """

    def __init__(self, vocabulary: Vocabulary, width: int, weights: np.ndarray | None = None) -> None:
        size = vocabulary.edge
        groups = -(-size // GROUP)
        shapes = [(len(PLACES), size + 1, width), (width,), (groups, width + 1), (groups, GROUP, width + 1)]
        total = sum(int(np.prod(s)) for s in shapes)
        fresh = weights is None
        if fresh:
            weights = np.random.default_rng(0).normal(0, 0.1, total)
        self.weights = weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        self.embedding, self.bias, self.group, self.member = (p.reshape(s) for p, s in zip(parts, shapes, strict=True))
        if fresh:
            # Without any context, tokens are as likely as in the corpus; places beyond the last token never occur.
            uses = np.full(groups * GROUP, 1e-9)
            uses[:size] = vocabulary.uses + 0.5
            uses = uses.reshape(groups, GROUP)
            self.group[:, -1] = np.log(uses.sum(1) / uses.sum())
            self.member[:, :, -1] = np.log(uses / uses.sum(1, keepdims=True))

    def hidden(self, context: np.ndarray) -> np.ndarray:
        """The hidden layer for each token, one in each column, and the constant input."""
        total = self.embedding[0].take(context[0], axis=0)
        for place in range(1, len(PLACES)):
            total += self.embedding[place].take(context[place], axis=0)
        total += self.bias
        out = np.ones((total.shape[1] + 1, len(total)), np.float32)
        out[:-1] = total.T
        np.tanh(out[:-1], out=out[:-1])
        return out

    def both_levels(self) -> np.ndarray:
        """Weights of each token, one in each row, added to those of its group."""
        return (self.member + self.group[:, None]).reshape(-1, self.group.shape[1])

    def layers_of(self, ids: np.ndarray) -> list[tuple[int | None, int, int]]:
        """Start and end of runs of the sorted ids: short ones for the group level (None), then each group's."""
        ends = np.searchsorted(ids, GROUP * np.arange(len(self.group) + 1)).tolist()
        runs = [(None, lo, min(lo + _RUN, len(ids))) for lo in range(0, len(ids), _RUN)]
        return runs + [(g, at, min(at + _RUN, hi)) for g, (lo, hi) in enumerate(zip(ends, ends[1:], strict=False)) for at in range(lo, hi, _RUN)]

    def score(self, ids: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Log-probability of every token given its window."""
        out = np.empty(len(ids))
        tokens = self.both_levels()
        for start in range(0, len(ids), _SCORED_AT_ONCE):
            order = by_token(ids[start : start + _SCORED_AT_ONCE], len(tokens)) + start
            part = ids[order]
            hidden = self.hidden(context.take(order, axis=1))
            total = np.ones(len(part), np.float32)
            for g, lo, hi in self.layers_of(part):
                total[lo:hi] *= odds(self.group if g is None else self.member[g], hidden[:, lo:hi]).sum(0)
            own = np.einsum("ji,ij->i", hidden, tokens.take(part, axis=0))
            out[order] = own - np.log(total)
        return out

    def learn(self, ids: np.ndarray, context: np.ndarray, squares: np.ndarray, batch: int, rate: float) -> None:
        """One pass of adaptive gradient steps; ``squares`` sums the squared gradients so far."""
        width = self.bias.size
        step = np.zeros_like(self.weights)
        sizes = [self.embedding.size, width, self.group.size]
        embedding, bias, group, member = np.split(step, np.cumsum(sizes))
        embedding, group, member = (
            g.reshape(w.shape) for g, w in ((embedding, self.embedding), (group, self.group), (member, self.member))
        )
        members, wanted = self.member.reshape(-1, width + 1), member.reshape(-1, width + 1)
        for start in range(0, len(ids), batch):
            order = by_token(ids[start : start + batch], len(members)) + start
            part, near = ids[order], context.take(order, axis=1)
            hidden = self.hidden(near)
            # What is expected of each output, by its probability, less what occurred.
            back = (-self.both_levels()).take(part, axis=0)[:, :-1].T.copy()
            sum_by_token(part, hidden, wanted)
            np.negative(wanted, out=wanted)
            group[:] = member.sum(1)
            for g, lo, hi in self.layers_of(part):
                weights, gradient = (self.group, group) if g is None else (self.member[g], member[g])
                inputs = hidden[:, lo:hi].copy()
                chances = odds(weights, inputs)
                # With ones for the constant input's weights, the last row sums the odds.
                sums = weights.T.copy()
                sums[-1] = 1
                sums = sums @ chances
                share = 1 / sums[-1]
                sums *= share
                back[:, lo:hi] += sums[:-1]
                inputs *= share
                gradient += chances @ inputs.T
            back *= 1 - hidden[:-1] ** 2
            bias[:] = back.sum(1)
            back = back.astype(float)
            for place, at in enumerate(near):
                sum_by_token(at, back, embedding[place])
            step /= len(part)
            squares += step**2
            root = np.sqrt(squares)
            root += 1e-6
            step *= rate
            step /= root
            self.weights -= step
            for weights in (self.group, members):
                np.clip(weights[:, :-1], -LIMIT, LIMIT, out=weights[:, :-1])


def learn_vocabulary(docs: DataFrame, text: str = "text", frequent: int = 2048, pieces: int = 2048) -> Vocabulary:
    """The most frequent words by counts over all texts (ties in alphabetical order), and the
    pieces that cover most letters of all other words, besides the single bytes."""
    limit_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in sliced(batches, 0):
            coded = code_words(pc.ascii_lower(piece.column(0)))
            uses = np.bincount(coded.codes, minlength=len(coded.words))
            yield pa.RecordBatch.from_arrays([coded.words, pa.array(uses)], names=["word", "uses"])

    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word string, uses long").filter("word != ''")
    counts = written(counts.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts")
    top = counts.orderBy(F.desc("uses"), "word").limit(frequent)
    vocabulary = Vocabulary([r["word"] for r in top.collect()], [])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = vocabulary.frequent(batch.column(0)) < 0
            letters = np.frombuffer(joined(batch.column(0).filter(pa.array(rare))), np.uint8).astype(np.int64)
            uses = np.asarray(batch.column(1))[rare][np.cumsum(letters == 32) - 1]
            code, whole = letters, np.ones(len(letters), bool)
            for length in range(2, LONGEST_PIECE + 1):
                code = code[:-1] << 8 | letters[length - 1 :]
                whole = whole[:-1] & (letters[length - 1 :] != 32)
                found, at = np.unique(code[whole], return_inverse=True)
                total = np.bincount(at, uses[: len(code)][whole], len(found))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), length)), pa.array(found), pa.array(total)], names=["length", "code", "uses"])

    cuts = counts.mapInArrow(cut, "length long, code long, uses double").groupBy("length", "code").agg(F.sum("uses").alias("uses"))
    best = cuts.orderBy(F.desc(F.col("uses") * (F.col("length") - 1)), "length", "code").limit(pieces).collect()
    chosen = [r["code"].to_bytes(r["length"], "big") for r in best]
    vocabulary = Vocabulary(vocabulary.words, sorted([*(bytes([b]) for b in range(256)), *chosen]))

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary.edge)
        for batch in batches:
            ids, starts = vocabulary.spell(batch.column(0))
            total += np.bincount(ids, np.repeat(np.asarray(batch.column(1)), np.diff(starts)), len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["token", "uses"])

    # One row for each token reaches the driver.
    tokens = counts.mapInArrow(use, "token long, uses double").groupBy("token").agg(F.sum("uses").alias("uses")).toArrow()
    vocabulary.uses = np.zeros(vocabulary.edge)
    vocabulary.uses[np.asarray(tokens["token"])] = np.asarray(tokens["uses"])
    return vocabulary


@dataclass
class PseudoLikelihoodModel:
    vocabulary: Vocabulary
    width: int
    weights: np.ndarray

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.vocabulary, self.width, self.weights)


def tokenized(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None, name: str = "tokens") -> DataFrame:
    """Append ``n_words`` and the token ids of each text, packed in a binary column ``name``.

    Training and scoring both read them, so write the result once where both follow.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        vocabulary = shared.value

        def run(texts: pa.Array) -> list[pa.Array]:
            ids, starts, count = vocabulary.tokens(texts)
            ids = ids.astype(vocabulary.id_type)
            return [pa.array(count), pa.array([ids[lo:hi].tobytes() for lo, hi in zip(starts, starts[1:], strict=False)], pa.binary())]

        return run

    return append_columns(docs, text, docs.columns if keep is None else keep, f"n_words long, `{name}` binary", make)


def unpacked(tokens: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of several texts end to end, and where each text starts (one more at the end)."""
    sizes = np.asarray(pc.binary_length(tokens), np.int64) // vocabulary.id_type.itemsize
    ids = np.frombuffer(b"".join(tokens.to_pylist()), vocabulary.id_type).astype(np.int64)
    return ids, np.concatenate([[0], np.cumsum(sizes)])


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", **settings: float) -> PseudoLikelihoodModel:
    """Train on the texts of ``docs``; ``settings`` are those of ``train_on_tokens``."""
    return train_on_tokens(tokenized(docs, vocabulary, text, []), vocabulary, **settings)


def train_on_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tokens: str = "tokens",
    width: int = 16,
    rounds: int = 1,
    batch: int = 16384,
    rate: float = 0.1,
) -> PseudoLikelihoodModel:
    """Train on every token of all texts in each round.

    Within a round tasks start from the same weights; afterwards these are
    averaged by the number of tokens each task learned from.
    """
    packed = docs.select(F.col(f"`{tokens}`").alias("tokens"))
    model = PseudoLikelihoodModel(vocabulary, width, WindowNetwork(vocabulary, width).weights)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            network, learned = shared.value.network(), 0
            squares = np.zeros_like(network.weights)
            for piece in sliced(batches, 0, _TOKEN_BYTES):
                ids, starts = unpacked(piece.column(0), shared.value.vocabulary)
                network.learn(ids, windows(ids, starts, shared.value.vocabulary.edge), squares, batch, rate)
                learned += len(ids)
            if learned:
                cells = [pa.array(np.arange(len(network.weights))), pa.array(network.weights.astype(float) * learned), pa.array(np.full(len(squares), learned))]
                yield pa.RecordBatch.from_arrays(cells, names=["cell", "total", "learned"])

        sums = packed.mapInArrow(learn, "cell long, total double, learned long").groupBy("cell")
        mean = sums.agg((F.sum("total") / F.sum("learned")).alias("mean")).toArrow()
        weights = model.weights.copy()
        weights[np.asarray(mean["cell"])] = np.asarray(mean["mean"])
        model = PseudoLikelihoodModel(vocabulary, width, weights)
    return model


def score(docs: DataFrame, model: PseudoLikelihoodModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_words``, ``log_likelihood`` (their sum) and ``mean_log_likelihood``.

    A text without words, or a null one, has sum 0 and no mean.
    """
    keep = docs.columns if keep is None else keep
    name = "tokens"
    while name in keep:
        name += "_"
    return score_tokens(tokenized(docs, model.vocabulary, text, keep, name), model, name)


def score_tokens(docs: DataFrame, model: PseudoLikelihoodModel, tokens: str = "tokens") -> DataFrame:
    """Replace the token column of ``tokenized`` by ``log_likelihood`` and ``mean_log_likelihood``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        network, vocabulary = shared.value.network(), shared.value.vocabulary

        def run(packed: pa.Array) -> list[pa.Array]:
            ids, starts = unpacked(packed, vocabulary)
            each = network.score(ids, windows(ids, starts, vocabulary.edge))
            return [pa.array(np.diff(np.concatenate([[0], np.cumsum(each)])[starts]))]

        return run

    kept = [c for c in docs.columns if c not in (tokens, "mean_log_likelihood")]
    found = append_columns(docs, tokens, kept, "log_likelihood double", make)
    return found.withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_words", F.lit(0)))
