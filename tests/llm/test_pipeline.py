"""The pipeline's filtering stages on rows made up for the tests: each drops what it should and nothing else."""

import os

import corpus_pipeline

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, dropped string, found string, doc string"


def _text(seed, words=60):
    return " ".join(f"w{seed}x{(k * 7919 + seed) % 1000}" for k in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", 0, "d", "f", "x") for i, text in rows], KINDS)


def test_one_row_of_near_duplicates_stays(spark):
    near = _text(1).rsplit(" ", 1)[0] + " changed"
    rows = [(1, _text(1)), (2, near), (3, _text(2)), (3, _text(2)), (4, _text(3)), (4, _text(4)), (None, _text(5)), (None, _text(5)), (None, _text(1)), (5, None), (6, "")]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert len(texts) == 7 and sum(text in (_text(1), near) for text in texts if text) == 1
    assert {_text(i) for i in (2, 3, 4, 5)} | {None, ""} <= set(texts)


def test_contaminated_rows_go(spark, tmp_path):
    spark.createDataFrame([(1, _text(9)), (2, None)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, _text(9)), (None, _text(9)), (2, _text(8)), (2, f"{_text(9)} {_text(7)}"), (3, None), (None, _text(6))]
    docs = _docs(spark, rows)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, [(2, _text(8)), (3, None), (None, _text(6))]))


def test_every_stage_of_the_pipeline(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{base}/labels.parquet").collect()}
    good = corpus_pipeline.keep_good_text(spark, docs, base)
    kept = {row.doc_id for row in good.select("doc_id").collect()}
    assert sum((doc_id in kept) == (quality == 1) for doc_id, quality in labels.items()) > 0.95 * len(labels)
    mixed = corpus_pipeline.mix_to_weights(spark, good, base)
    assert mixed.columns == docs.columns and {row.doc_id for row in mixed.select("doc_id").collect()} <= kept
    packed = corpus_pipeline.pack_ids(spark, good, base).collect()
    assert {row.doc_id for row in packed} == kept
