"""Prepares a text corpus for training: each stage reads what the one before it kept.

``STAGES`` lists the stages in order. Each takes (session, documents, folder of
the tables) and returns a table; all but the last keep the columns of the
documents. ``run`` writes the result of every stage to the shared work folder,
so that a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.llm import bpe, decontamination, language_id, personal_data, simhash
from loopline.llm.queries import tokenizer_path
from loopline.llm.work import discard, written_alone


def chosen(docs: DataFrame, judge: Callable[..., DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` for which the columns that ``judge`` appends meet ``condition``.

    The documents' own columns are renamed meanwhile, so that none of them can
    clash with those of the operator.
    """
    given = docs.toDF(*[f"given_{c}" for c in docs.columns])
    kept = judge(given, text="given_text").filter(condition)
    return kept.select(*[F.col(f"given_{c}").alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and those without a letter."""
    model = language_id.train(docs)
    return chosen(docs, lambda given, text: language_id.identify(given, model, text), "lang_pred != 'und'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the smallest id.

    Rows without an id lead only groups in which no row has one. Of rows with
    equal ids, a hash of all their columns decides; of equal rows, one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("content"))
    placed = docs.withColumn("__place", place)
    groups = simhash.near_duplicates(placed, shingle_words=4, max_distance=4, key="__place")
    first = groups.filter("__place = component_id").select("__place").distinct()
    return placed.join(first, "__place", "left_semi").dropDuplicates(["__place"]).drop("__place")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return chosen(docs, lambda given, text: decontamination.find_passages(given, benchmark, text=text), "n_hit = 0")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows the new text."""
    model = personal_data.train(personal_data.example_table(spark))
    given = docs.toDF(*[f"given_{c}" for c in docs.columns])
    clean = personal_data.redact(personal_data.find(given, model, "given_text"), "given_text")
    values = {c: F.col(f"given_{c}") for c in docs.columns} | {"n_chars": F.length("given_text").cast("long")}
    return clean.select(*[values[c].alias(c) for c in docs.columns])


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (little-endian unsigned 32-bit) and their number."""
    encoded = bpe.encode(docs, tokenizer_path(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; only the last result stays in the work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = written_alone(spark, partial(stage, spark, docs, sf_dir), f"corpus-{name}")
        discard(docs)
        docs = kept
    return docs
