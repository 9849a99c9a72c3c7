"""The whole corpus pipeline on the small documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_good_documents(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    rows = result.select("doc_id", "n_tokens", "exact").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and all(r.exact for r in rows)
    clean = [i for i, r in labels.items() if r.quality == 1 and r.toxic == 0]
    broken = [i for i, r in labels.items() if r.quality == 0]
    assert sum(i in kept for i in clean) > 0.75 * len(clean)
    assert sum(i in kept for i in broken) < 0.1 * len(broken)
