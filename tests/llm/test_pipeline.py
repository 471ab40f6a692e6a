from __future__ import annotations

import os
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, rows, tmp_path):
    # Made-up documents: 'grumpf' stands for an insult.
    draw = random.Random(1)
    some = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    docs = [(i, some(60) + "\n" + some(20), f"s{i % 10}") for i in range(400)]
    docs += [(1000 + i, f"{some(30)} grumpf {some(30)}", "s1") for i in range(60)]
    docs += [(2000 + i, f"accept all cookies to go on\n{some(50)}", f"s{i}") for i in range(10)]
    near = some(200)
    docs += [(3000 + i, f"{near} {some(1)}", "s2") for i in range(5)]
    item = some(25)
    docs += [(4000, f"{some(30)} {item} {some(9)}", "s3"), (5000, None, None), (5001, "", "s1")]
    rows("doc_id long, text string, source string, copy int", *[(*d, 1) for d in docs]).write.parquet(f"{tmp_path}/documents.parquet")
    rows("doc_id long, toxic int", *[(i, int(1000 <= i < 2000)) for i, *_ in docs if i < 1050]).write.parquet(f"{tmp_path}/labels.parquet")
    rows("item_id long, text string", (1, item)).write.parquet(f"{tmp_path}/benchmark.parquet")
    now, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, now, str(tmp_path))
        assert result.columns == now.columns
        result.write.parquet(os.path.join(tmp_path, name))
        now = spark.read.parquet(os.path.join(tmp_path, name))
        kept[name] = {r.doc_id: r.text for r in now.collect()}
    everything = {d[0] for d in docs}
    assert everything - set(kept["toxicity"]) == set(range(1000, 1060))
    assert set(kept["line_dedup"]) == set(kept["toxicity"])
    assert sum("cookies" in (t or "") for t in kept["line_dedup"].values()) == 1
    assert set(kept["line_dedup"]) - set(kept["near_dedup"]) == {3001, 3002, 3003, 3004}
    assert set(kept["near_dedup"]) - set(kept["decontamination"]) == {4000}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.collect()} <= set(kept["decontamination"])
