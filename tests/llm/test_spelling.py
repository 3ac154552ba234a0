"""Spelling variants against all words that one edit can make. All words are made up for the test."""

import random

import numpy as np
import pytest

from topicwire.llm import spelling

LETTERS = "abeé"


def edited(word):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    made = {a + c + b for a, b in cuts for c in LETTERS} | {a + c + b[1:] for a, b in cuts if b for c in LETTERS} | {a + b[1:] for a, b in cuts if b}
    return made - {word}


@pytest.mark.parametrize("leaf_words, sample_words", [(spelling.LEAF_WORDS, spelling.SAMPLE_WORDS), (40, 300)])
def test_forms_and_roots_equal_a_plain_search(spark, monkeypatch, leaf_words, sample_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample_words)
    random.seed(5)
    words = {"".join(random.choices(LETTERS, k=random.randint(6, 9))): int(5 ** random.uniform(1, 9)) for _ in range(3000)} | {"b" * 3000: 9}
    rows = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")).collect()
    forms = {}
    for word, n in words.items():
        near = [w for w in edited(word) if w in words] if len(word) < 3000 else []
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = (best if best and words[best] >= 5 * n else None, len(near))

    def root(word):
        return root(forms[word][0]) if forms[word][0] else word

    assert {r.word: (r.form, r.n_near, r.root, r.n, r.form_n) for r in rows} == \
        {w: (*forms[w], root(w), n, words.get(forms[w][0])) for w, n in words.items()}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße strASSE Éclair-éclair 7colours×colours short", None, "", "Colours " * 4000]
    found = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), least_count=1)
    assert {r.word: r.n for r in found.collect()} == {"straße": 1, "strasse": 1, "Éclair": 1, "éclair": 1, "colours×colours": 1, "colours": 4000}
    assert spelling.spelling_variants(found.where("false")).count() == 0


def test_one_edit():
    pairs = [("abcabc", "abcabd", True), ("abcabc", "abcabc", False), ("abcabc", "bacabc", False), ("aabb", "aaabb", True),
             ("abcd", "xabcd", True), ("abcd", "abcdx", True), ("abcd", "abxxd", False), ("abcd", "dabca", False)]
    for a, b, near in pairs:
        codes = spelling._codes([a, b])
        assert spelling.one_edit_apart(codes[:1], codes[1:]).tolist() == [near]
    assert (spelling.letter_counts(["aÿa", ""]).sum(axis=1) == np.array([3, 0])).all()
