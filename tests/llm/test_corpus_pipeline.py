"""The chained stages over a small table of documents."""

import corpus_pipeline
from support import data_dir


def test_pipeline_packs_what_the_filters_keep(spark):
    folder = data_dir("sf0.01")     # the smallest table with enough toxic texts to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert kept and kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    assert all(r.length & (r.length - 1) == 0 and 4 * r.length == len(r.ids) for r in pieces)
    clean = [d for d, r in known.items() if r.toxic == 0 and r.quality == 1]
    toxic = [d for d, r in known.items() if r.toxic == 1]
    assert len(kept & set(clean)) > 0.7 * len(clean)
    assert len(kept & set(toxic)) < 0.4 * len(toxic)
