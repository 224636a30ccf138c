"""Quality rules whose limits follow the corpus.

Each document is measured with built-in expressions. Quantile sketches of the
measures are kept per language and source; they merge, so partitions and groups
combine without a second look at the documents. A document is dropped when a
measure lies far outside the middle half of its own group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Limits of one measure: this many middle-half widths, ``slack`` at least, beyond the middle half."""

    measure: str
    slack: float
    low: bool = False


RULES = (
    Rule("symbols_per_word", slack=0.2),
    Rule("repeated_lines", slack=0.3),
    Rule("word_length", slack=2.0, low=True),
)


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append counts of words, characters, symbols, repeated lines and repeated passages.

    ``n_repeat_words`` counts words inside any five-word passage that occurs
    twice or more in the text, its first occurrence included. Null texts have
    no words. A kept column named like a count gives way to it.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in COUNTS]
    kept = [F.col(f"`{c}`") for c in names]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    step = docs.select(
        *kept,
        F.split(F.btrim(whole, F.lit(SPACE_CHARACTERS)), SPACE).alias("__words"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "").alias("__lines"),
        F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    names = [F.col(f"`{c}`") for c in names]
    words = F.col("__words")
    # A text of white space alone splits into one empty word.
    count = F.when(F.element_at(words, 1) == "", 0).otherwise(F.size(words)).cast("long")
    passage = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), lambda i: F.xxhash64(*[words[i + k] for k in range(REPEAT_WINDOW)])
    )
    step = step.select(
        *names,
        "n_symbols",
        count.alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) > REPEAT_WINDOW, passage).alias("__passages"),
    )
    counts = [F.col(c) for c in COUNTS[:-1]]
    # Few texts repeat a passage; only theirs are sorted to find where.
    placed = F.transform("__passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("__passages")) < F.size("__passages")
    step = step.select(*names, *counts, F.when(repeats, F.sort_array(placed)).alias("__sorted"))
    in_order = F.col("__sorted")
    same = F.filter(
        in_order,
        lambda x, i: F.coalesce(x["h"] == F.get(in_order, i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(in_order, i + 1)["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(same, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(x - a["last"], F.lit(REPEAT_WINDOW))).alias("n")),
        lambda a: a["n"],
    )
    return step.select(*names, *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def measures() -> dict[str, Column]:
    """What the rules look at, from the counts of ``measure``; null without words."""
    words = F.nullif(F.col("n_words"), F.lit(0)).cast("double")
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.when(words > 0, F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)).cast("double")),
        "word_length": F.col("word_chars") / words,
    }


def limits(measured: DataFrame, lang: str, source: str, settled: int = 100, widths: float = 6.0) -> DataFrame:
    """Lowest and highest accepted value of each rule's measure per language and source.

    The quartiles of a source are blended with those of its whole language, from
    merged sketches. With ``settled`` documents a source counts half, with more of
    them ever closer to whole, so that no single document moves limits by much.
    """
    each = measured.filter("n_words > 0").select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source"), *[c.alias(n) for n, c in measures().items()])
    names = [r.measure for r in RULES]
    own = each.groupBy("lang", "source").agg(
        F.count(names[0]).alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]
    )
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(f"all_{n}") for n in names])
    both = own.join(whole.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
    share = F.col("n") / (F.col("n") + settled)

    def quantile(name: str, rank: float) -> Column:
        own, whole = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for sketch in (name, f"all_{name}"))
        return share * own + (1 - share) * whole

    out = []
    for rule in RULES:
        quarter, three = quantile(rule.measure, 0.25), quantile(rule.measure, 0.75)
        reach = F.greatest(widths * (three - quarter), F.lit(rule.slack))
        out.append((three + reach).alias(f"most_{rule.measure}"))
        if rule.low:
            out.append((quarter - reach).alias(f"least_{rule.measure}"))
    return both.select("lang", "source", *out)


def judge(measured: DataFrame, accepted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Append ``within_limits``: no measure lies outside the limits of its group; false without words."""
    columns = [F.col(f"m.`{c}`") for c in measured.columns if c != "within_limits"]
    same = F.col(f"m.`{lang}`").eqNullSafe(F.col("l.lang")) & F.col(f"m.`{source}`").eqNullSafe(F.col("l.source"))
    inside = F.lit(True)
    for rule in RULES:
        value = measures()[rule.measure]
        inside &= value <= F.col(f"l.most_{rule.measure}")
        if rule.low:
            inside &= value >= F.col(f"l.least_{rule.measure}")
    return measured.alias("m").join(accepted.alias("l"), same, "left").select(*columns, F.coalesce(inside, F.lit(False)).alias("within_limits"))
