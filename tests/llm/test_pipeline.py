"""The stages that turn documents into packed sequences, one after the other.  All texts are made up for this test."""

import numpy as np

import corpus_pipeline

OWN = ["score", "removed_lines", "size", "shard", "start", "words", "quota", "length"]


WORDS = ["".join(w) for w in np.random.default_rng(0).choice(list("abcdefgh"), (300, 5))]


def text(seed: int, words: int = 150, add: tuple = ()) -> str:
    pick = np.random.default_rng(seed)
    each = pick.choice(WORDS, words).tolist()
    for word in add:
        each.insert(int(pick.integers(words)), word)
    return " ".join(each)


def test_stages_keep_columns_and_take_effect(spark, scratch):
    shared = text(1000, 60)
    texts = {k: text(k) for k in range(160)} | {k: text(k, 40, ("zog", "grak") * 3) for k in range(160, 200)}
    texts |= {200: text(7) + " end", 201: text(8), 210: f"{shared}\n{text(210)}", 211: f"{text(211)}\n{shared}"}
    texts |= {300: None, 301: "", 302: " \n ", 303: text(303, 30_000)}
    rows = [(k, t, "en", "ab"[k % 2] if k % 5 else None, len(t or ""), *["own"] * len(OWN)) for k, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in OWN)
    spark.createDataFrame([*rows, (None, text(400), None, "a", None, *[None] * len(OWN))], columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, 1, int(k >= 160)) for k in texts if k < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    documents = spark.read.parquet(f"{scratch}/documents.parquet")
    names, after = documents.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, scratch).write.parquet(f"{scratch}/{name}")
        documents = spark.read.parquet(f"{scratch}/{name}")
        assert name == "packing" or documents.columns == names
        after[name] = documents.collect()
    ids = {name: {r.doc_id for r in found} for name, found in after.items()}
    assert not ids["toxicity"] & set(range(160, 200)) and set(range(160)) | {300, 301, 303, None} <= ids["toxicity"]
    cleaned = {r.doc_id: r.text for r in after["line_dedup"]}
    assert cleaned[210] == texts[210] and cleaned[211] == text(211) and 201 not in cleaned
    assert all(r[c] == "own" for r in after["ngram_join"] if r.doc_id is not None for c in OWN)
    assert 7 in ids["ngram_join"] and 200 not in ids["ngram_join"] and {8, 303} <= ids["ngram_join"]
    assert ids["mixing"] <= ids["ngram_join"] and ids["packing"] == ids["mixing"]
    filled = {}
    for r in after["packing"]:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048
