"""The training-data operators on small rows made up for these tests, against brute force or exact round trips."""

import hashlib
import itertools
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wordtally.llm import language, line_dedup, mixing, ngram_join, packing, quality, shard_table, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, score string"


def passage(seed: int, words: int = 60) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(words))


def documents(spark, texts: dict):
    return spark.createDataFrame([(k, t, "en", "s", "x") for k, t in texts.items()], DOCS)


def test_repeated_passages_stay_in_the_first_document_only(spark):
    shared, own = passage(1, 30) + "\n" + passage(2, 30), {k: passage(10 + k) for k in range(5)}
    texts = {
        1: f"{own[1]}\n{shared}", 2: f"intro\n{shared}\n{own[2]}", 3: shared, 4: f"{own[4]}\nshort line", 5: "short line",
        6: None, 7: "", 8: f"{own[0]}\n{own[0]}",
    }
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert {k: r.text for k, r in rows.items()} == texts | {2: f"intro\n{own[2]}", 3: ""}
    assert rows[2].removed_lines == [1, 2] and rows[1].removed_lines == []
    assert line_dedup.remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicate_groups_match_brute_force(spark):
    base, random = passage(3, 100).split(), np.random.default_rng(0)
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: None, 4: "  ", 5: "one two", 6: "One  two", 7: "one two three"}
    for k in range(8, 40):  # copies with up to five changed words
        changed = base.copy()
        for at in random.integers(0, 100, k % 6):
            changed[at] = f"w{k}"
        texts[k] = " ".join(changed)
    assert_groups_match_brute_force(spark, texts)


def test_copies_edited_too_much_for_the_group_keep_their_links_to_each_other(spark):
    random, texts = np.random.default_rng(5), {}
    for k in range(240):  # copies of three texts with up to five edits and shorter or longer ends
        words = passage(30 + k % 3, 120).split()[: int(random.integers(90, 121))]
        for at in random.integers(0, 90, random.integers(0, 6)):
            words[at] = f"w{k // 9}x{at % 4}"
        texts[k] = " ".join(words + passage(200 + k // 6, int(random.integers(0, 20))).split())
    assert_groups_match_brute_force(spark, texts)


def assert_groups_match_brute_force(spark, texts: dict):
    sets = {}
    for k, t in texts.items():
        w = (t or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [
        (a, b) for a, b in itertools.combinations(texts, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    group, before = {k: k for k in texts}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in texts}


def test_toxic_words_are_learned_from_examples_and_unlabelled_text(spark):
    words, random = passage(0, 80).split(), np.random.default_rng(4)
    texts = {k: " ".join(random.choice(words, 40)) + " nastyword" * (k % 5 == 0) for k in range(300)} | {998: None, 999: ""}
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    assert scored.columns == ["doc_id", "text", "lang", "source", "score"]
    found = {r.doc_id: r.score for r in scored.collect()}
    assert all((found[k] >= 0.7) == (k % 5 == 0) for k in range(200, 300)) and max(found[998], found[999]) < 0.7
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).agg({"score": "max"}).first()[0] == 0


def test_languages_are_told_apart(spark):
    words = {"aa": ["tion", "the", "and", "with"], "bb": ["ung", "der", "und", "mit"]}
    random = np.random.default_rng(2)
    rows = [(k, " ".join(random.choice(words[lang], 30)), lang) for k in range(100) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "123 ...", None), (502, "", "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id < 60"))).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert [found[k].lang_pred for k in (500, 501, 502)] == ["und"] * 3


def test_quality_statistics_and_verdict(spark):
    eight = "a b c d e f g h"
    texts = {1: f"{eight} x {eight}\nline\nline\n \n ", 2: None, 3: "é#| ", 4: passage(4, 40)}
    rows = {r.doc_id: tuple(r)[1:] for r in quality.statistics(documents(spark, texts)).collect()}
    assert rows[1] == (19, 25, 0, 1, 16, True) and rows[2] == (0, 0, 0, 0, 0, True) and rows[3] == (1, 3, 2, 0, 0, True)
    assert rows[4] == (40, 240, 0, 0, 0, False)
    docs = documents(spark, {k: " ".join(w + "##" * (k % 10 == 0) for w in passage(k, 40).split()) for k in range(200)})
    labels = spark.createDataFrame([(k, int(k % 10 > 0)) for k in range(100)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 10 > 0) for r in quality.judge(docs, labels).collect())


def test_quality_learns_from_every_document(spark):
    """Each of 30,000 rows widens the range of some tree, and every label counts for the threshold."""
    value = F.when(F.col("id") % 3000 == 7, F.col("id") * 1e6).otherwise(F.rand(1))
    feature, split, _ = quality.grow_forest(spark.range(30_000).select(F.col("id").alias("doc_id"), value.alias("rate")))
    assert feature.max() == 0 and (split.max(axis=1) > 1).sum() == len({r[0] for r in spark.range(7, 30_000, 3000).selectExpr("pmod(xxhash64(id), 100)").collect()})
    for rows in ([], [(0.5, 1.0)] * 9):
        plain = quality.grow_forest(spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, a double, b double"))
        assert plain[0].max() == -1
    random = np.random.default_rng(4)
    for high in (4, 10_000):
        values = random.integers(0, high, 25_000) / high
        good = random.random(25_000) > values
        known = spark.createDataFrame(pd.DataFrame({"anomaly": values, "good": good}))
        each = np.unique(values)
        order = np.argsort(values)
        bad = np.r_[0, np.cumsum(~good[order])][np.searchsorted(values[order], each, side="right")]
        kept = np.searchsorted(values[order], each, side="right")
        best = int(np.argmin(bad + good.sum() - (kept - bad)))
        assert quality.calibrate(known) == (each[best] + each[best + 1]) / 2
    assert quality.calibrate(known.where("good")) == quality.calibrate(known.limit(0)) == 1.0


def test_blocks_go_to_the_highest_quotients():
    targets = [53.0, 24.0, 23.0, 0.5]
    for blocks in (1, 4, 7, 100, 1001):
        won = [0] * 4
        for _ in range(blocks):
            won[max(range(4), key=lambda k: (targets[k] / (2 * won[k] + 1), -k))] += 1
        assert mixing.apportion(targets, blocks) == won


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    texts = {k: passage(k, 30 * k) for k in range(30)} | {90: None, 91: "İstanbul don't. a.. <|EndOfText|> É, 1.5\x1cx"}
    packed = packing.pack(packing.tokenize(documents(spark, texts)).drop("ids")).collect()
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32) for r in packed if r.doc_id == k)
        cut = [ids[a : a + 2048] for a in range(0, len(ids), 2048)]
        assert own == [(2048 * n, len(part), zlib.crc32(part.tobytes())) for n, part in enumerate(cut)]
    for _, pieces in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end <= 2048


def test_plan_uses_every_piece_once():
    counts = {2048: 2, 1500: 3, 548: 2, 300: 4, 248: 3, 7: 5}
    used = {}
    for times, sizes in packing.plan(counts):
        assert sum(sizes) <= 2048
        for size in sizes:
            used[size] = used.get(size, 0) + times
    assert used == counts


def test_shards_share_the_table_evenly_and_keep_most_slots():
    names = [f"n{k}" for k in range(7)]
    before, after = shard_table.lookup_table(names, 1009), shard_table.lookup_table(names[:-1], 1009)
    assert np.ptp(np.bincount(before)) <= 1
    assert (before == after)[before < 6].mean() > 0.7
    with pytest.raises(ValueError):
        shard_table.lookup_table(names, 1000)


def test_archives_give_back_every_payload(spark, scratch):
    long = "ü" * 3_000_000  # several chunks
    same = "x" * 100
    pages = {1: same, 2: same, 3: None, 4: "", 5: "short", 6: "short", 7: long, 8: "a\r\n\r\nWARC/1.1\r\n" * 20}
    table = spark.createDataFrame([(k, f"http://a/{k}\r\nb", h) for k, h in pages.items()] + [(2, None, same)], "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(table, f"file://{scratch}/archives").checkpoint()).collect()
    for k, html in pages.items():
        own = sorted((r for r in chunks if r.page_id == k), key=lambda r: r.chunk_no)
        payload = (html or "").encode()
        assert own[-1].last and own[-1].payload_bytes == len(payload)
        assert own[-1].payload_digest == hashlib.sha256(payload).hexdigest()
        if k == 2:
            assert {(r.record_type, r.refers_to) for r in own} == {("revisit", 1)} and len(own) == 2
        else:
            assert own[0].record_type == "response" and b"".join(bytes(r.data) for r in own) == payload
    assert warc.read_archives(warc.write_archives(table.limit(0), f"file://{scratch}/none").checkpoint()).count() == 0
