"""Made-up documents for the tests, odd ones among them."""

import random

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

# Null, empty, blank, wordless, repeated and non-ASCII texts, and one long word.
ODD = [
    None, "", " \t\n ", "1 2 . !", "same text here", "same text here", "Año Ñandú: ¿qué? ÉTÉ", "漢字かな混じり文 🙂 ok",
    "it's <|endoftext|> I'LL", "x" * 3000, "a\x1cb\x85c d　e", "ΑΣ Σ İ", "line\nline\nother\nline",
]
WORDS = {
    "en": "the of and house water light with from under green river stone walking shine".split(),
    "de": "der und das haus wasser licht mit von unter gruen fluss stein gehen schein".split(),
}


def prose(count: int, seed: int = 0, lang: str = "en", words: int = 40) -> list[str]:
    draw = random.Random(f"{seed}{lang}")
    return [" ".join(draw.choices(WORDS[lang], k=words)).capitalize() + "." for _ in range(count)]


def documents(spark, texts, lang=None):
    rows = [(i, t, lang[i] if lang else "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashes(docs, *names):
    """The documents with extra columns named like results or working columns."""
    for name in names:
        docs = docs.selectExpr("*", f"'kept' AS `{name}`")
    return docs
