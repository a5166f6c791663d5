"""Word labels against one pass over the whole text.  All texts and words are made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest

from wordtally.llm import language
from wordtally.llm.arrays import text_slices

WORDS = {"aa": ["tion", "the", "and", "with", "été"], "bb": ["ung", "der", "und", "mit", "für"]}


@pytest.fixture(scope="module")
def model():
    pick = np.random.default_rng(1)
    excerpts = [(" ".join(pick.choice(WORDS[lang], 24)), k) for _ in range(40) for k, lang in enumerate(WORDS)]
    return language.LanguageModel(list(WORDS), language.fit(excerpts, 2))


def texts_of_all_lengths():
    pick = np.random.default_rng(2)
    words = [*WORDS["aa"], *WORDS["bb"], "xyz", "q", "r-s", "--", "\n"]
    return [" ".join(pick.choice(words, n)) for n in (1, 5, 127, 128, 129, 256, 700, 3000)] + ["", None, "12 -", "x" * 900, " " * 900]


@pytest.mark.parametrize("piece", [1 << 19, 200])
def test_long_texts_are_labelled_as_a_whole(model, monkeypatch, piece):
    monkeypatch.setattr(language, "PIECE", piece)
    # weak evidence and sticky transitions carry far, so a cut anywhere would show
    weights = (model.weights[0] / 20, model.weights[1] / 20, np.array([[4.0, 0.0], [0.5, 4.0]]))
    for text in texts_of_all_lengths():
        (texts,) = text_slices(pa.array([text]))
        words = language._words(texts)
        scores = language._potentials(words, weights[0], weights[1])[None]
        wanted = np.zeros((0, 2))
        if scores.size:
            wanted = language.forward_backward(scores, np.ones(scores.shape[:2], bool), weights[2])[0][0]
        found = [each for *_, each in language._labelled(texts, weights)]
        assert np.allclose(np.concatenate([np.zeros((0, 2)), *found]), wanted, atol=1e-9)
        assert np.allclose(language._label(texts, weights)[0], wanted.mean(axis=0) if len(wanted) else 0)


def test_words_of_a_text_that_switches_languages(spark, model):
    first, second = ["the", "tion"] * 100, ["und", "für"] * 100
    rows = [(1, " ".join(first + second).upper()), (2, None), (3, "1, 2"), (None, "der"), (1, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(language.label_words(docs, model).collect(), key=lambda r: (r.doc_id or 0, r.word_no))
    assert [(r.doc_id, r.word, r.lang) for r in found if r.doc_id is None] == [(None, "der", "bb")]
    long = [(r.word_no, r.word, r.lang) for r in found if r.doc_id == 1]
    wanted = [(k, w, "aa" if k < 200 else "bb") for k, w in enumerate(first + second)]
    assert sorted(long) == sorted([*wanted, (0, "the", "aa")])
    assert language.label_words(docs.limit(0), model).count() == 0
    assert language.label_words(docs, language.LanguageModel([], None)).count() == 0


def test_a_long_text_and_clashing_columns(spark, model):
    rows = [(1, "the und " * 300_000, "own"), (1, "der und mit", "own"), (2, "", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = language.identify(docs, model).select("doc_id", "lang_pred", "score").collect()
    assert len(found) == 3 and (2, "und", 0.0) in [tuple(r) for r in found] and all(0 <= r.score <= 1 for r in found)
    assert language.identify(docs.limit(0), model).count() == 0
