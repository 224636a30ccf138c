"""Corpus queries over a folder of tables, each the full result of one operator.

Every function takes a session and the folder of the tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.llm import (
    bpe,
    centroids,
    decontamination,
    language_id,
    lm_scoring,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_files,
)
from loopline.llm.work import discard, work_folder, written


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path() -> str:
    """The lower-casing vocabulary with word ends in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of each document."""
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer_path(), keep=["doc_id"])
    return bpe.decode(encoded, tokenizer_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, token count and checksum of each document as read back from token files."""
    docs = read_documents(spark, data_dir)
    folder = work_folder(spark, "token-files")
    token_files.write_token_files(docs, tokenizer_path(), folder)
    return token_files.read_token_files(spark, folder, docs.schema["doc_id"]).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of them, chosen by id, is never learned from."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_documents(spark, data_dir), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def spelled(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: str, kind: str) -> Column:
    """Number of spans of one kind, named after it."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and digest of known formats, and all spans."""
    model = secret_scan.train(*secret_scan.sample_strings())
    found = secret_scan.scan(read_documents(spark, data_dir), model, keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[counted("secrets", kind) for kind in ("assign", "access", "hex")],
        F.sha2(spelled(known), 256).alias("base_sha256"),
        spelled(F.col("secrets")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and whose passages they are."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_passages(read_documents(spark, data_dir), benchmark, keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.col("items").cast("array<string>")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of each document under a network trained on all of them."""
    docs = read_documents(spark, data_dir)
    vocabulary = lm_scoring.learn_vocabulary(docs)
    tokens = written(lm_scoring.tokenized(docs, vocabulary, keep=["doc_id"]), "tokens")
    return lm_scoring.score_tokens(tokens, lm_scoring.train_on_tokens(tokens, vocabulary))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
    )
    placed = sharding.number_slots(docs, "doc_id")
    return placed.withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether it is kept, by fixed rules and by limits of its language and source."""
    docs = read_documents(spark, data_dir)
    measured = written(quality_rules.measure(docs, keep=["doc_id", "lang", "source"]), "quality")
    judged = quality_rules.judge(measured, quality_rules.limits(measured, "lang", "source"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & F.col("within_limits")).alias("kept"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of well-formed values, and all spans."""
    model = personal_data.train(personal_data.example_table(spark))
    found = personal_data.find(read_documents(spark, data_dir), model, keep=["doc_id"])
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    spans = F.transform("personal", lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"], s["end"], s["known"]))
    found = found.select("doc_id", spans.alias("spans"), F.filter(spans, lambda s: s["known"]).alias("known"))
    return found.select(
        "doc_id",
        *[counted("known", kind) for kind in personal_data.KINDS],
        F.sha2(spelled(F.col("known")), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a classifier; a fifth of them, chosen by id, is never learned from."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_classifier.train(docs, labels.filter(~held_out))
    found = quality_classifier.score(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding with the squared distances of its cluster and of all, and its centroid's digest."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    order = F.sha2(F.concat(F.lit("1:"), F.col("key").cast("string")).cast("binary"), 256)
    found, centres = centroids.cluster_vectors(vectors, "embedding", "vec_id", order)
    found = written(found, "clusters")
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    spelled_out = [",".join(str(int(x)) for x in centre) for centre in centres]
    # One row for each centroid.
    clusters = spark.createDataFrame(
        [(j, sums.get(j, 0), sum(sums.values()), hashlib.sha256(c.encode()).hexdigest()) for j, c in enumerate(spelled_out)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
