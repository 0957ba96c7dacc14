"""The corpus pipeline on a small folder of made-up documents, odd rows included."""

import corpus_pipeline


def test_all_stages_run_on_odd_rows(spark, scratch):
    words = [f"word{k}" for k in range(400)]

    def good(seed):
        return " ".join(words[(seed * 31 + k * (seed % 7 + 1)) % 400] for k in range(120)) + ".\nfooter of the site"

    def bad(seed):
        return " ".join(f"#{k * seed % 97}#$" for k in range(120))

    rows = [(i, good(i) if i % 4 else bad(i)) for i in range(200)]
    copies = [(1000 + i, good(1)) for i in range(20)]
    # One id with another text, a row that repeats id and text, and rows without id, text or both.
    odd = [(1000, good(2) + " and more " + good(3)), (1, good(1)), (None, good(5)), (3000, None), (None, None), (3001, ""), (3002, "x" * 2000)]
    docs = spark.createDataFrame([(i, t, "en", None if i == 3 else "site", len(t or "")) for i, t in rows + copies + odd],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")

    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept.append(stage(spark, kept[-1], scratch).checkpoint())
        assert kept[-1].columns == docs.columns
    quality, lines, unique = kept[1:]
    assert {r.doc_id for r in quality.where("doc_id < 200").collect()} == {i for i in range(200) if i % 4}
    assert lines.where("source = 'site' AND text LIKE '%footer of the site'").isEmpty() and lines.count() == quality.count()
    ids = sorted(r.doc_id for r in unique.where("doc_id = 1 OR doc_id BETWEEN 1000 AND 1019").collect())
    assert ids == [1, 1000]  # the first copy, and the other text of a shared id
    out = corpus_pipeline.run(spark, scratch)
    assert out.count() > 50 and out.where("decoded_sha256 IS NULL OR n_tokens <> size(ids)").isEmpty()
