"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Well-formed values are taken by their format alone. Beside them, wide patterns
propose less regular spellings, and gradient-boosted trees judge each proposal
by its format and by the words before it. The trees become one SQL expression,
so that a text is searched and judged in a single pass without a shuffle.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.llm.spans import blocks, bound, running

KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<start:int,end:int,value:string>>"

# Well-formed values. Possessive repeats of single characters keep a search linear in the text.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-](?:(?!\.(?![A-Za-z0-9-]))[A-Za-z0-9.-])*+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:(?![ -](?![0-9]))[0-9 -])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a format to be worth a search.
_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}

# Wide patterns for other spellings of the same kinds.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?(?:at|AT|@) ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(] ?(?:dot|DOT|\.) ?[\])] ?|\.)[A-Za-z]{2,24}",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9.])[0-9]{4}[ ._-]{1,3}[0-9]{4}[ ._-]{1,3}[0-9]{4}[ ._-]{1,3}[0-9]{2,4}(?![0-9.])",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3,5}\)?[ ./-]{1,2}[0-9]{3,4}[ ./-]?[0-9]{3,5}(?![0-9A-Za-z-])",
}
_PROPOSAL_SIGNS = {"email": r"[\[(] ?(?:at|AT|@)", "ip": r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:", "card": r"[0-9]{4}[ ._-]", "phone": r"[0-9]{3}\)?[ ./-]"}
_CONTEXT = {
    "email": r"mail|contact|write|reach|send",
    "ip": r"\bip\b|address|host|server|login",
    "card": r"card|visa|credit|debit|pay",
    "phone": r"phone|\btel|call|fax|mobile|cell|dial",
}
_OTHER = r"isbn|order|part|invoice|version|serial|date|item|page|code|\bno\b|price|total|[$#€]\s*$"
FEATURES = ("kind", "digits", "length", "marks", "bracket", "luhn", "related", "other")


def spans_of(text: Column, pattern: str, sign: str) -> Column:
    """Leftmost non-overlapping matches with their code point positions, end exclusive.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """

    def placed(hits: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        ends = running(steps, lambda a, b: a + b)
        return F.zip_with(hits, ends, lambda hit, end: F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))

    found = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(sign), found).otherwise(F.array().cast(_SPANS))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        twice = (F.ascii(F.substring(digits, -i, F.lit(1))) - 48) * (2 - i % 2)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def digits_of(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def card_number(digits: Column) -> Column:
    return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)


def well_formed(kind: str, spans: Column) -> Column:
    """Spans whose values are right for their kind."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return F.filter(spans, lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.filter(spans, lambda s: card_number(digits_of(s)))
    if kind == "phone":
        return F.filter(spans, lambda s: F.length(digits_of(s)).between(10, 15))
    return spans


def labelled(kind: int, spans: Column) -> Column:
    """Spans with their kind."""
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"))
    )


def described(text: Column, spans: Column) -> Column:
    """Proposals with the features that the trees look at."""

    def features(s: Column) -> Column:
        kind = s["kind"]
        before = F.lower(F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))))
        digits = digits_of(s)
        related = reduce(lambda rest, k: F.when(kind == k, before.rlike(_CONTEXT[KINDS[k]])).otherwise(rest), range(len(KINDS)), F.lit(False))
        values = {
            "kind": kind,
            "digits": F.length(digits),
            "length": F.length(s["value"]),
            "marks": F.length(F.regexp_replace(s["value"], "[A-Za-z0-9]", "")),
            "bracket": s["value"].contains("("),
            "luhn": card_number(digits),
            "related": related,
            "other": before.rlike(_OTHER),
        }
        return F.struct(*[s[c].alias(c) for c in ("start", "end")], *[values[f].cast("double").alias(f) for f in FEATURES])

    return F.transform(spans, features)


def proposals(text: Column) -> Column:
    """Overlapping proposals of all kinds with their features."""
    every = [labelled(k, spans_of(text, PROPOSALS[kind], _PROPOSAL_SIGNS[kind])) for k, kind in enumerate(KINDS)]
    return described(text, F.concat(*every))


@dataclass
class ProposalModel:
    """Boosted trees as (weight, text form), and the least probability accepted per kind."""

    trees: list[tuple[float, str]]
    thresholds: dict[int, float] = field(default_factory=dict)

    def probability(self, span: Column) -> Column:
        margin = sum((weight * tree_expression(tree, span) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, span: Column) -> Column:
        limit = reduce(lambda rest, k: F.when(span["kind"] == k, self.thresholds[k]).otherwise(rest), self.thresholds, F.lit(2.0))
        return self.probability(span) >= limit


def tree_expression(described_tree: str, span: Column) -> Column:
    """A fitted tree, as Spark ML prints it, over the features of ``span``."""
    lines = [line.strip() for line in described_tree.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def read() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read()
        lines.pop(0)  # the matching Else
        return F.when(span[FEATURES[int(feature)]] <= float(limit), low).otherwise(read())

    return read()


def made_up_examples(count: int = 3_000, seed: int = 5) -> list[tuple[str, bool]]:
    """Made-up labelled snippets: personal data in irregular spellings, and look-alikes."""
    draw = random.Random(seed)

    def some(letters: str, least: int, most: int | None = None) -> str:
        return "".join(draw.choices(letters, k=draw.randint(least, most or least)))

    def fill(shape: str) -> str:
        return "".join(some("0123456789", 1) if c == "0" else c for c in shape)

    def phone() -> str:
        return fill(draw.choice(["(000) 000-0000", "000-000-0000", "000 000 0000", "0000/0000000"]))

    def card(valid: bool) -> str:
        while True:
            digits = some("0123456789", 16)
            total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
            if (total % 10 == 0) == valid:
                return draw.choice([". ", "_", ".", " - "]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def address() -> str:
        user, host = (some("abcdefghilmnoprstuv", 3, 9) for _ in range(2))
        return f"{user} {draw.choice(['(at)', '[at]', '(@)'])} {host}{draw.choice([' (dot) ', ' [dot] ', '.'])}com"

    related = ["phone ", "tel. ", "call me: ", "mobile ", "fax "]
    other = ["order ", "part no ", "isbn ", "invoice ", "serial ", "item code ", "total $"]
    plain = ["and ", "with ", "then the ", ""]
    makers = [
        lambda: (draw.choice(related) + phone(), True),
        lambda: (draw.choice(plain) + fill("(000) 000-0000"), True),
        lambda: (draw.choice(other) + phone(), False),
        lambda: (draw.choice(plain) + fill("000 000 000"), False),
        lambda: (draw.choice(plain) + address(), True),
        lambda: (draw.choice(plain) + ":".join(some("0123456789abcdef", 4) for _ in range(8)), True),
        lambda: (draw.choice(["card ", "visa ", *plain]) + card(True), True),
        lambda: (draw.choice([*plain, *other]) + card(False), False),
    ]
    return [draw.choice(makers)() for _ in range(count)]


def train(examples: DataFrame, precision: float = 0.98, iterations: int = 6, depth: int = 3) -> ProposalModel:
    """Fit the trees on three quarters of labelled snippets (``text``, ``personal``).

    On the rest, each kind gets the lowest threshold above which at least
    ``precision`` of its proposals are personal data; without one, none pass.
    """
    rows = examples.select(F.col("personal").cast("double").alias("label"), F.xxhash64("text").alias("draw"), F.inline(proposals(F.col("text"))))
    rows = rows.coalesce(1).cache()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.filter("pmod(draw, 4) > 0"))
    fitted = GBTClassifier(maxIter=iterations, maxDepth=depth, seed=1).fit(vectors)
    model = ProposalModel([(w, t.toDebugString) for w, t in zip(fitted.treeWeights, fitted.trees, strict=True)])
    span = F.struct(*[F.col(f) for f in FEATURES])
    held = rows.filter("pmod(draw, 4) = 0").select("kind", "label", span.alias("span"))
    steps = held.select("kind", "label", F.floor(20 * model.probability(F.col("span"))).alias("step"))
    counts = steps.groupBy("kind", "step").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    rows.unpersist()
    for k in {r["kind"] for r in counts}:
        right = total = 0
        for r in sorted((r for r in counts if r["kind"] == k), key=lambda r: -r["step"]):
            right, total = right + r["right"], total + r["all"]
            if right >= precision * total:
                model.thresholds[int(k)] = r["step"] / 20
    return model


def example_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(made_up_examples(), "text string, personal boolean")


def find(docs: DataFrame, model: ProposalModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``personal``: start, kind (index in KINDS), end and whether the format is well-formed.

    Spans are sorted by start, then kind; positions are code points with the end
    exclusive. Well-formed values always stay; proposals that overlap one are
    left out. Null and empty texts have none.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "personal"]
    columns = [F.col(f"`{c}`") for c in kept]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = [labelled(k, well_formed(kind, spans_of(whole, FORMATS[kind], _SIGNS[kind]))) for k, kind in enumerate(KINDS)]

    def short(s: Column, known: bool) -> Column:
        return F.struct(s["start"].alias("start"), s["kind"].cast("int").alias("kind"), s["end"].alias("end"), F.lit(known).alias("known"))

    searched = docs.select(
        *columns,
        F.sort_array(F.transform(F.concat(*known), lambda s: short(s, True))).alias("__known"),
        F.filter(proposals(whole), model.accepts).alias("__likely"),
    )

    def reach(block: Column) -> Column:
        return F.struct(F.element_at(block, 1)["start"].alias("start"), F.array_max(F.transform(block, lambda k: k["end"])).alias("end"), block.alias("spans"))

    def overlap(one: Column, other: Column) -> Column:
        return (one["start"] < other["end"]) & (other["start"] < one["end"])

    def apart(near: Column) -> Column:
        return F.filter("__likely", lambda s: ~F.exists(near, lambda b: overlap(b, s) & F.exists(b["spans"], lambda k: overlap(k, s))))

    added = F.when(F.size("__likely") > 0, bound(F.transform(blocks(F.col("__known")), reach), apart)).otherwise(F.col("__likely"))
    return searched.select(*columns, F.sort_array(F.concat("__known", F.transform(added, lambda s: short(s, False)))).alias("personal"))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``personal`` by its kind in brackets and drop that column.

    Overlapping spans are replaced as one, named after the first.
    """

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(f"`{text}`"), done["at"] + 1, s["start"] - done["at"])
        name = F.element_at(F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS]), s["kind"] + 1)
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], F.array(gap, name)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    def close(done: Column) -> Column:
        rest = F.substring(F.col(f"`{text}`"), done["at"] + 1, F.length(F.col(f"`{text}`")))
        return F.concat(F.array_join(done["out"], ""), rest)

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    cleaned = F.aggregate("personal", empty, add, close)
    return found.withColumn(text, F.when(F.size("personal") > 0, cleaned).otherwise(F.col(f"`{text}`"))).drop("personal")
