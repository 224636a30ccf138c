"""Secrets in text: known formats, and random-looking strings by Markov models.

Two first-order Markov models over characters are trained from labelled
strings: random ones, as in keys and tokens, and ordinary identifiers and long words. A string
counts as a secret when its log-likelihood ratio per character lies above that
of every ordinary string held back from training.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loopline.llm.batches import append_columns

KINDS = ("assign", "access", "hex", "random")
_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_WORDS = (
    "account active address amount archive backup batch block buffer build cache category channel client cluster code column "
    "comment config connection content counter customer daily data database default delivery detail device document domain "
    "download element entry error event export factor field file filter folder format function group handler header history "
    "image import index input invoice item job key label language last level limit line list load local location log manager "
    "map master member message method model module monitor month name network node note number object offset option order "
    "output owner package page parameter parent part path payment period person phone plan point port position price process "
    "product profile project query queue range rate record reference region release report request resource response result "
    "role room route rule sample schedule schema score search section segment sensor server service session setting shard "
    "signal size source stage start state station status step storage stream string summary support system table target task "
    "temporary test text thread time title total trace track transfer type unit update upload user value vector version view "
    "weather window worker year zone"
).split()
# Ordinary words as long as a key, in the languages of common corpora.
_LONG_WORDS = (
    "internationalization institutionalization counterrevolutionaries electroencephalogram uncharacteristically "
    "deinstitutionalization compartmentalization incomprehensibilities otorhinolaryngologist psychopharmacological "
    "geschwindigkeitsbegrenzung krankenversicherungskarte bundesverfassungsgericht aufenthaltsgenehmigung "
    "rechtsschutzversicherung arbeitsunfähigkeitsbescheinigung donaudampfschifffahrtsgesellschaft wahrscheinlichkeitsrechnung "
    "straßenverkehrsordnung lebensmittelunverträglichkeit anticonstitutionnellement intergouvernementalisation "
    "constitutionnellement professionnalisation electroencefalografista "
    "otorrinolaringologo desproporcionadamente internacionalizacion constitucionalmente contrarrevolucionario "
    "inconstitucionalissimamente otorrinolaringologista precipitevolissimevolmente "
    "internazionalizzazione sovramagnificentissimamente elettroencefalogramma verantwoordelijkheidsgevoel "
    "arbeidsongeschiktheidsverzekering aansprakelijkheidsverzekering "
).split()


def sample_strings(count: int = 4_000, seed: int = 1) -> tuple[list[str], list[str]]:
    """Made-up labelled strings: random ones, and ordinary identifiers, long words and drawn lines, ``count`` of each."""
    draw = np.random.default_rng(seed)
    alphabets = [_LETTERS[:62], _LETTERS[:64], _LETTERS[26:62], _LETTERS[:62]]
    secret = ["".join(draw.choice(list(alphabets[i % 4]), draw.integers(20, 64))) for i in range(count)]
    ordinary = []
    for i in range(count):
        if i % 8 in (3, 5):
            word = str(draw.choice(_LONG_WORDS))
            ordinary.append((word, word.capitalize(), word.upper())[i % 3])
            continue
        if i % 16 == 7:  # drawn lines and placeholders of one character, each in turn
            ordinary.append(_LETTERS[i // 16 % len(_LETTERS)] * int(draw.integers(20, 81)))
            continue
        words = [str(w) for w in draw.choice(_WORDS, draw.integers(3, 7))]
        if i % 3 == 0:
            words = [w.capitalize() for w in words]
        if i % 2:
            words.insert(int(draw.integers(1, len(words) + 1)), str(draw.integers(0, 10 ** int(draw.integers(1, 9)))))
        name = ("", "_", "-", "/")[i % 4].join(words)
        ordinary.append(name.upper() if i % 7 == 0 else name)
    return secret, ordinary


def coded(text: str) -> np.ndarray:
    """Characters as positions in the models' alphabet; others are its last place."""
    table = np.full(128, len(_LETTERS))
    table[np.frombuffer(_LETTERS.encode(), np.uint8)] = np.arange(len(_LETTERS))
    return table[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127)]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each character pair, and the ratio that marks a secret."""

    ratio: np.ndarray
    threshold: float = 0.0

    def score(self, text: str) -> float:
        """Mean ratio per character pair; above zero is likelier random than ordinary."""
        at = coded(text)
        return float(self.ratio[at[:-1], at[1:]].mean()) if len(at) > 1 else -np.inf


def train(secret: list[str], ordinary: list[str], smoothing: float = 0.5) -> RandomnessModel:
    """Fit both models on four fifths of the strings and set the threshold on the rest."""
    size = len(_LETTERS) + 1

    def chances(strings: list[str]) -> np.ndarray:
        pairs = np.full((size, size), smoothing)
        for text in (s for i, s in enumerate(strings) if i % 5):
            at = coded(text)
            np.add.at(pairs, (at[:-1], at[1:]), 1)
        return np.log(pairs / pairs.sum(1, keepdims=True))

    model = RandomnessModel(chances(secret) - chances(ordinary))
    model.threshold = max([0.0, *(model.score(s) for s in ordinary[::5])])
    return model


def find_secrets(text: str | None, model: RandomnessModel) -> list[tuple[int, int, int]]:
    """Start, kind (index in KINDS) and end of each secret, in order; positions are code points."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((a, b) for a, _, b in spans)
    for m in _CANDIDATE.finditer(text):
        a, b = m.span()
        if model.score(m[0]) > model.threshold:
            while known and known[0][1] <= a:  # candidates come in order
                known.pop(0)
            if not known or known[0][0] >= b:
                spans.append((a, 3, b))
    return sorted(spans)


def scan(docs: DataFrame, model: RandomnessModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``secrets``: kind, start and end of each secret in the whole text.

    Kinds are ``assign`` (a value given to a password or key), ``access`` (an
    access key id), ``hex`` (a long hexadecimal string) and ``random`` (found by
    the model alone). A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    item = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def run(texts: pa.Array) -> list[pa.Array]:
            # One linear pass finds the texts worth a closer look.
            likely = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"[:=]|[0-9a-f]{16}|AKIA|[A-Za-z0-9+/_=-]{20}"), False))
            found = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(likely):
                found[i] = [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in find_secrets(texts[i].as_py(), shared.value)]
            return [pa.array(found, pa.list_(item))]

        return run

    return append_columns(docs, text, docs.columns if keep is None else keep, "secrets array<struct<start:int,kind:string,end:int>>", make)
