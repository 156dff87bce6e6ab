"""The stages together, on documents made for the purpose."""

import random

import corpus_pipeline


def texts():
    """Made-up documents: distinct texts, copies, rejected forms and a benchmark passage."""
    word = lambda draw: draw.choice(["some", "plain", "words", "here,"]) + str(draw.randrange(999))
    line = lambda draw: " ".join(word(draw) for _ in range(12)).capitalize() + "."
    good = lambda k: "\n".join(map(line, [random.Random(k)] * 6))
    rows = [(i, f"Home | About\n{good(i)}", "en", f"s{i % 2}") for i in range(200)]
    rows += [(1000 + i, rows[i][1] + " end", "en", "s0") for i in range(20)]
    rows += [(2000 + i, f"w{i}{i} | " * 80 + "### $$$", "en", "s1") for i in range(60)]
    rows += [(3000, good(777) + " " + good(9000).split("\n")[0] + " " + good(9000).split("\n")[1], "en", "s1")]
    rows += [(4000, None, None, None), (4001, "", "en", "s0")]
    return [(*r, len(r[1] or "")) for r in rows], " ".join(good(9000).split("\n")[:2])


def test_decisions_take_effect(spark, scratch_dir):
    rows, item = texts()
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(r[0], int(r[0] // 1000 != 2), 0) for r in rows if r[0] < 4000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert number == 4 or set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
    good = set(range(200))
    assert not left[0] & set(range(2000, 2060)) and good <= left[0]
    assert left[1] == left[0]
    assert "Home" not in " ".join(r.text or "" for r in spark.read.parquet(f"{scratch_dir}/1").collect())
    assert not left[2] & set(range(1000, 1020)) and good <= left[2]
    assert left[3] == left[2] - {3000} and left[4] == left[3]


def test_empty_and_odd_tables(spark, data_root, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0
