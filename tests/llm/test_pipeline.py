"""The whole pipeline on a small folder. All texts are made up for the test."""

import random

import corpus_pipeline

WORDS = [a + b for a in "ka lo mi ne su ta ri vo".split() for b in "ran del mos tik bu fen".split()]


def test_every_stage_takes_effect_on_odd_rows(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage, item, original = text(80), text(12), text(20)
    rows = [(i, text(60), "en", "web", 1) for i in range(200)]
    rows += [(i, " ".join(rng.choices(WORDS, k=50) + rng.choices(["grubslur", "vilehate"], k=12)), "en", "web", 1) for i in range(200, 260)]
    rows += [(300, passage + "\n" + text(40), "en", "web", 1), (301, text(40) + "\n" + passage, None, None, None)]
    rows += [(400, original, "en", "web", 1), (401, original + " once more", "en", "web", 1)]
    rows += [(500, f"{text(30)} {item} {text(30)}", "en", "web", 1)]
    rows += [(600, None, None, None, None), (601, "", "en", "web", 0), rows[0], (None, text(30), "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r.doc_id: r for r in docs.collect()}
    ids = {name: set(rows) for name, rows in seen.items()}
    assert ids["toxicity"] == {r[0] for r in rows} - set(range(200, 260))
    assert ids["line dedup"] == ids["toxicity"]
    assert passage in seen["line dedup"][300].text and passage not in seen["line dedup"][301].text
    assert ids["line dedup"] - ids["near duplicates"] == {401}
    assert item not in seen["benchmark decontamination"][500].text and item in seen["near duplicates"][500].text
    last = seen["sentencepiece"]
    assert set(last) == ids["benchmark decontamination"] >= {*range(200), 300, 301, 400, 500, 600, 601, None}
    assert docs.count() == len(last) and all(r.round_trip for r in last.values())
