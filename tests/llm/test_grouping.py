"""Vector clusters and spelling groups against brute-force versions."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loopline.llm import centroids, spelling
from tests.llm.rows import ODD, documents

SIZE = 6


def plain_clusters(vectors, clusters, rounds):
    """Lloyd's rounds without any bounds."""
    centres = vectors[:clusters].copy()
    for turn in range(rounds + 1):
        squares = ((vectors[:, None] - centres[None]) ** 2).sum(2)
        cluster = squares.argmin(1)
        if turn == rounds:
            return cluster, squares.min(1), centres
        for j in range(len(centres)):
            if (cluster == j).any():
                centres[j] = vectors[cluster == j].sum(0) // (cluster == j).sum()


def test_clusters_equal_those_without_bounds(spark):
    draw = np.random.default_rng(3)
    good = [[float(x) for x in row] for row in draw.normal(0, 1, (400, SIZE)) + draw.integers(0, 4, (400, 1))]
    good += [good[5]] * 40 + [[0.5] * SIZE] * 3
    odd = [None, [], [1.0] * (SIZE - 1), [1.0] * (SIZE - 1) + [None], [math.nan] * SIZE, [math.inf] + [0.0] * (SIZE - 1)]
    rows = [(i, v, "kept") for i, v in enumerate([*good, *odd])]
    table = spark.createDataFrame(rows, "id long, v array<double>, cluster string").repartition(5)
    found, centres = centroids.cluster_vectors(table, "v", "id", F.col("key"), clusters=7, rounds=4, size=SIZE, scale=8)
    whole = np.floor(np.array(good) * 8).astype(int)
    cluster, distance, wanted = plain_clusters(whole, 7, 4)
    got = sorted(found.collect())
    assert [r.id for r in got] == list(range(len(good)))
    assert [(r.cluster, r.distance) for r in got] == list(zip(cluster.tolist(), distance.tolist(), strict=True))
    assert centres.tolist() == wanted.tolist()


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [5.0, 5.0])], "id long, v array<float>")
    found, centres = centroids.cluster_vectors(table, "v", "id", F.col("key"), size=2, scale=1)
    # Of two equal centroids the first takes all; the other has no vectors and stays.
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (2, 0, 0)]
    assert centres.tolist() == [[0, 1], [0, 1], [5, 5]]
    found, centres = centroids.cluster_vectors(table.limit(0), "v", "id", F.col("key"), size=2)
    assert found.columns == ["id", "cluster", "distance"] and found.count() == 0 and len(centres) == 0


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(0, 3, (2000, 8)) + 40 * draw.integers(0, 5, (2000, 1)))
    history = centroids.History([vectors[:5]])
    state = [np.zeros(2000, int), np.full(2000, -1), np.zeros(2000), np.zeros(2000)]
    assert history.assign(vectors, *state) == 2000
    history.rounds.append(history.now + 0.1)
    assert history.assign(vectors, *state) < 1000


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_groups_equal_all_pairs(spark):
    draw = random.Random(5)
    vocabulary = {"".join(draw.choices("abcdé", k=draw.randint(1, 6))): draw.randint(1, 40) for _ in range(400)}
    vocabulary |= {"x" * 3000: 9, "x" * 2999: 3, "x" * 2998 + "yy": 30, "thee": 100, "theé": 50, "漢字かな": 2, "漢字かなま": 1}
    table = spark.createDataFrame(list(vocabulary.items()), "word string, n long").repartition(3)
    got = {r.word: r for r in spelling.spelling_variants(table).collect()}
    assert got.keys() == vocabulary.keys()
    forms = {}
    for word, n in vocabulary.items():
        near = sorted((-m, other) for other, m in vocabulary.items() if one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), forms[word])
        assert got[word].form_n == vocabulary.get(forms[word])
    for word in vocabulary:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_words_of_texts(spark):
    texts = [*ODD, "Été ÉTÉ été étÉ × a÷b", "don't Don't"]
    expected = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        expected.update("".join(c if "a" <= c <= "z" or "\xc0" <= c <= "\xff" else " " for c in lowered).split())
    counts = spelling.count_words(documents(spark, texts))
    assert {r.word: r.n for r in counts.collect()} == expected
    assert spelling.spelling_variants(spelling.count_words(documents(spark, [None, "1"]))).count() == 0
