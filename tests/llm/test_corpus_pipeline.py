"""The order of the mix lasts through files."""

import corpus_pipeline
from courtside.llm import mixing


def test_mix_lasts_through_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing.mix, "__defaults__", (None, 500))
    docs = spark.createDataFrame([(k, f"text {k} " * (k % 50), f"s{k % 3}") for k in range(600)], "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").repartition(5).write.parquet(f"{tmp_path}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    encoded.write.parquet(f"{tmp_path}/encoded")
    want = {r.doc_id: r.slot for r in mixing.mix(docs).collect()}
    slots = [r.mix_slot for r in encoded.collect()]
    assert slots == sorted(slots) and len(set(slots)) > 10
    assert {r.doc_id: r.mix_slot for r in spark.read.parquet(f"{tmp_path}/encoded").collect()} == want
