"""The corpus pipeline on small rows, odd ones included."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    r = random.Random(3)
    say = lambda n: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))
    # made-up texts; "zorgon" stands for an insult
    rows = [(i, say(300) + (" zorgon you zorgon" * 3 if i % 4 == 0 else ""), "en", f"s{i % 3}", 5) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " end", "en", "s1", 5) for i in range(1, 40, 4)] + [rows[1], (None, say(50), None, None, None), (2000, None, "en", "s0", None), (2001, "mail x.y@example.com now " + say(60), "en", "s2", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = docs.collect()
    ids = [x["doc_id"] for x in left["toxicity"]]
    assert sum(i is not None and i < 400 and i % 4 == 0 for i in ids) <= 3 and len(ids) >= 310
    ids = [x["doc_id"] for x in left["near duplicates"]]
    assert len(ids) == len(set(ids)) and None in ids and 2000 in ids and not any(1000 <= (i or 0) < 2000 for i in ids)
    assert next(x for x in left["private data"] if x["doc_id"] == 2001)["text"].startswith("mail <email> now")
    assert len(left["private data"]) == len(ids)
    assert {x["doc_id"] for x in left["source mix"]} <= set(ids) and left["source mix"]
    assert len(left["tokens"]) == len(left["source mix"]) and all(x["n_tokens"] == len(x["ids"]) for x in left["tokens"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left["tokens"])
