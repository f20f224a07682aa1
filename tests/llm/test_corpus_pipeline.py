"""The stages one after the other on the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_lose_only_what_they_name(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5 and names[-1] == "packing"
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{scratch}/{name.replace(' ', '-')}"
        stage(spark, kept, sf001).write.parquet(out)
        new = spark.read.parquet(out)
        assert new.columns == docs.columns
        assert new.select("doc_id").exceptAll(kept.select("doc_id")).count() == 0
        kept = new
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count() > 0


def test_odd_rows_pass_every_stage(spark, sf001, scratch):
    """Ids that repeat or are missing, other columns with clashing names, short benchmark items; texts come from the tables."""
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en' and n_chars > 2000").orderBy("doc_id").limit(12).collect()]
    question = "What is the capital of the smallest country in the whole wide world?"  # made up
    spark.createDataFrame([(1, "the"), (2, "and"), (3, question), (4, None), (5, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, t) for i, t in enumerate(texts[:6])] + [(None, texts[6]), (None, texts[7]), (3, texts[8]), (3, texts[9]), (0, texts[0]), (None, texts[10] + " " + question), (40, None), (41, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int, packed_with long, _key_ int"
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "s", 1, 2, 3) for i, t in rows], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.dtypes == [tuple(c.split(" ")) if c.split(" ")[1] != "long" else (c.split(" ")[0], "bigint") for c in schema.split(", ")]
    kept = sorted((-1 if r.doc_id is None else r.doc_id, r.text[:99]) for r in docs.collect())
    assert kept == sorted([(i, t[:99]) for i, t in enumerate(texts[:6])] + [(-1, texts[6][:99]), (-1, texts[7][:99]), (3, texts[8][:99]), (3, texts[9][:99])])
    assert corpus_pipeline.packed(spark, docs, scratch).groupBy().sum("length").first()[0] > 0


def test_empty_table_passes_every_stage(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).collect() == []


def test_the_benchmark_stage_shuffles_no_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.without_benchmarks(spark, docs, sf001)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert 0 < kept.count() <= docs.count()


def test_passages_go_whichever_earlier_document_has_them(spark):
    """Made-up lines: many documents have one of them, and only one in their midst has them all in a row."""
    word = lambda *at: "w" + "x".join(map(str, at))
    lines = [" ".join(word(line, i) for i in range(25)) for line in range(4)]
    own = lambda doc: " ".join(word(9, doc, i) for i in range(60))
    texts = [(i, f"{own(i)} {lines[i % 4]} {own(i + 1000)}") for i in range(200) if i != 100]
    texts += [(100, f"{own(100)} {' '.join(lines)}"), (300, f"{' '.join(lines)} {own(300)}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long")
    cut = {r.doc_id: r.text for r in corpus_pipeline.passages_once(spark, docs, "").collect()}
    assert cut == dict(texts) | {300: own(300)}
