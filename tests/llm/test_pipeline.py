"""The corpus pipeline drops, redacts and encodes what it should, and nothing else."""

from pathlib import Path

import corpus_pipeline
from loopline.session import checkpoint_dir
from tests.llm.rows import ODD, SCHEMA, documents, prose


def test_stages_take_effect(spark, tmp_path):
    clean = prose(20, words=80)
    passage = prose(1, 9)[0]
    # The address is made up for the test.
    texts = [*clean, clean[0], f"{clean[1]} {passage}", f"{clean[2]} {clean[3]} joe@example.com", None, " . "]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["language"]) == set(range(23))
    assert set(kept["near_duplicates"]) == set(range(23)) - {20}
    assert set(kept["decontamination"]) == set(range(20)) | {22}
    assert kept["personal_data"][22].text == f"{clean[2]} {clean[3]} <EMAIL>"
    assert kept["personal_data"][22].n_chars == len(kept["personal_data"][22].text)
    assert kept["personal_data"][0].text == clean[0]
    assert set(kept["encoding"]) == set(range(20)) | {22} and all(r.n_tokens for r in kept["encoding"].values())


def test_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, "never found here")], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    for texts in (ODD, []):
        docs = documents(spark, texts).selectExpr("*", "1 AS score", "2 AS ids", "3 AS n_hit", "4 AS personal")
        for name, stage in corpus_pipeline.STAGES[:4]:
            columns = docs.columns
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == columns
        assert {(r.score, r.ids, r.n_hit, r.personal) for r in docs.collect()} == ({(1, 2, 3, 4)} if texts else set())


def test_one_row_of_each_group_stays(spark, tmp_path):
    a, b, c, d = prose(4, words=80)
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (None, d), (7, d), (2, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (0, c), (7, d)])


def test_only_the_result_stays_in_the_work_folder(spark, tmp_path):
    documents(spark, prose(5)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "never found here")], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 5
    assert [p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before] == ["corpus-encoding"]
