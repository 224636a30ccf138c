"""Passages, quality counts, personal data and shards against plain definitions."""

import re
from collections import defaultdict

import pytest

from loopline.llm import decontamination, personal_data, quality_rules, sharding
from tests.llm.rows import ODD, documents, prose, with_clashes


def test_passages_match_brute_force(spark):
    items = [(1, prose(1, 9)[0]), (2, "short item"), (3, None), (4, " . "), (5, prose(1, 9)[0])]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    copied = " ".join(items[0][1].split()[5:20])
    texts = [*ODD, f"Été, {copied.upper()}! end", f"{copied} {copied}", "a Short-ITEM.", " ".join(items[0][1].split()[:9])]
    docs = with_clashes(documents(spark, texts), "item_id", "items")
    rows = decontamination.find_passages(docs, benchmark).orderBy("doc_id").collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    for text, row in zip(texts, rows, strict=True):
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word.findall(text or "")]
        hit, found = set(), set()
        for item, passage in items:
            own = word.findall((passage or "").lower())
            for k in range(max(1, len(own) - 9) if own else 0):
                run = own[k : k + 10]
                for i in range(len(words) - len(run) + 1):
                    if words[i : i + len(run)] == run:
                        hit.update(range(i, i + len(run)))
                        found.add(item)
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), found)
        assert sum(len(word.findall(text[p.start : p.end])) for p in row.passages) == len(hit)


def test_large_benchmarks_are_searched_in_blocks(spark, monkeypatch):
    long = prose(1, 3, words=60)[0]
    items = [(1, prose(1, 9)[0]), (2, "short item"), (None, "other short item"), (3, None), (4, long), (4, prose(1, 5)[0])]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    words = long.split()
    texts = [*ODD, f"a {long} {items[0][1]} b", " ".join(words[20:45]), "other short item short item", f"{words[0]} {items[5][1]}", " ".join(words[51:])]
    docs = with_clashes(documents(spark, texts), "item_id", "items")
    whole = decontamination.find_passages(docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_CHARS", 150)
    assert len(list(decontamination.dealt([i for i in items if i[1]], 10, 150))) > 3
    assert decontamination.find_passages(docs, benchmark).orderBy("doc_id").collect() == whole
    assert sum(r.n_hit > 0 for r in whole) == 4


def test_quality_counts_match_brute_force(spark):
    repeated = "one two three four five six. "
    texts = [*ODD, repeated * 3, "a b c d e f a b c d e", "w w w w w w w", "#1 *2* $3 | <b>", *prose(3)]
    docs = with_clashes(documents(spark, texts), "n_symbols", "h")
    rows = quality_rules.measure(docs, keep=["doc_id", "h"]).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        hit = {i for at in places.values() if len(at) > 1 for k in at for i in range(k, k + 5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        counts = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit))
        assert counts == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)


def test_limits_follow_each_group_and_keep_ordinary_texts(spark):
    texts = prose(200) + ["### ### " + prose(1)[0].replace(" ", " ### "), None]
    measured = quality_rules.measure(documents(spark, texts), keep=["doc_id", "lang", "source"])
    accepted = quality_rules.limits(measured, "lang", "source")
    kept = [r.within_limits for r in quality_rules.judge(measured, accepted).orderBy("doc_id").collect()]
    assert kept == [True] * 200 + [False, False]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.train(personal_data.example_table(spark))


def plain_personal_data(text):
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        r"[0-9](?:[ -]?[0-9])+",
        r"\+[0-9][ ().0-9-]+[0-9]",
    ]

    def right(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == 1:
            return all(int(p) <= 255 for p in value.split("."))
        if kind == 2:
            total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if right(k, m[0]))


def test_personal_data_formats_and_redaction(spark, model):
    # Personal data made up for the test.
    texts = [
        *ODD, "a@b.c_d@e.f x@y.z a@b..c a@b.c.-d", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111-2 4111-1111-1111-1111",
        "🙂 é a@b.co, call (743) 555-3824", "+1 (743) 555-3824 +12345", "1" * 5000, "a@b" + ".c" * 5000, "1.2.3.4 ends 1.2.3.4",
    ]
    found = personal_data.find(with_clashes(documents(spark, texts), "personal", "value"), model)
    for text, row in zip(texts, found.orderBy("doc_id").collect(), strict=True):
        assert [(s.start, s.kind, s.end) for s in row.personal if s.known] == plain_personal_data(text or "")
    clean = [r.text for r in personal_data.redact(found).orderBy("doc_id").collect()]
    assert clean[: len(ODD)] == ODD
    assert clean[len(ODD) + 3] == "🙂 é <EMAIL>, call <PHONE>" and clean[-1] == "<IP> ends <IP>"


def test_texts_with_very_many_hits(spark, model):
    # Addresses made up for the test.
    lines = [f"10.0.{i % 256}.{i % 199} u{i}@example.com or u{i} (at) example.com" for i in range(10_000)]
    found = personal_data.find(documents(spark, ["\n".join(lines)]), model)
    known = [(s.start, s.kind, s.end) for s in found.first().personal if s.known]
    assert known == plain_personal_data("\n".join(lines)) and len(known) == 20_000


def test_trees_tell_unseen_examples_apart(spark, model):
    examples = personal_data.made_up_examples(800, seed=77)
    rows = [(i, text, None, None, int(personal)) for i, (text, personal) in enumerate(examples)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, personal_data LONG")
    found = personal_data.find(docs, model).selectExpr("personal_data", "size(personal) > 0 AS hit").collect()
    caught = [r.hit for r in found if r.personal_data]
    false = [r.hit for r in found if not r.personal_data]
    assert sum(caught) > 0.6 * len(caught) and sum(false) < 0.05 * len(false)


def test_shards_move_only_into_a_new_one_and_follow_weights(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id")
    weights = [1.0, 2.0, 1.0]
    placed = rows.select("doc_id", sharding.shard_of(rows.doc_id, weights).alias("a"), sharding.shard_of(rows.doc_id, [*weights, 1.0]).alias("b"))
    found = placed.collect()
    assert all(r.a == r.b or r.b == 3 for r in found)
    assert abs(sum(r.a == 1 for r in found) / len(found) - 0.5) < 0.02
    with pytest.raises(ValueError):
        sharding.shard_of(rows.doc_id, [1.0, 0.0])


def test_slots_have_no_gaps_with_null_and_repeated_keys(spark):
    keys = [None, None, 1, 1, 1, *range(2, 500)]
    rows = spark.createDataFrame([(k, "kept") for k in keys], "doc_id LONG, slot STRING")
    placed = sharding.number_slots(rows.withColumn("shard", sharding.shard_of(rows.doc_id, [1.0] * 4)), "doc_id", buckets=8)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r["slot"])
    assert sum(map(len, slots.values())) == len(keys)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
