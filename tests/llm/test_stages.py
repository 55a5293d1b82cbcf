"""The stages that turn raw documents into packed rows, one after another, over small texts made up for this test."""

import random

import corpus_pipeline


def _rows():
    rng = random.Random(2)
    def text(n):
        return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    item = text(15)
    rows = [(i, text(rng.randint(30, 200)), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, "too short", "en", "s0", 9), (101, "again and again " * 40, "en", "s0", 1), (102, None, "en", "s1", 0)]
    rows += [(103, rows[4][1], "en", "s2", 1), (104, rows[5][1] + " more", "en", "s2", 1)]
    rows += [(105, f"{text(40)} {item} {text(40)}", "en", "s1", 1)]
    return rows, item


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rows, item = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    columns = docs.columns
    for name in ("quality rules", "near duplicates", "benchmark passages", "source mix"):
        docs = stages[name](spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    before = {r[0]: r[1] for r in rows}
    assert kept["quality rules"] == {i: t for i, t in before.items() if i not in (100, 101, 102)}
    assert kept["near duplicates"].keys() == kept["quality rules"].keys() - {103, 104}
    cleaned = kept["benchmark passages"]
    assert cleaned.keys() == kept["near duplicates"].keys() and item not in cleaned[105]
    assert all(cleaned[i] == before[i] for i in cleaned if i != 105)
    assert kept["source mix"].items() <= cleaned.items() and len(kept["source mix"]) > 20
    assert stages["token ids"](spark, docs, str(tmp_path)).count() > 0
