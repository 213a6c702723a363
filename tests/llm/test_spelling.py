"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerlane.llm import spelling


def one_error(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=10):
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def check(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(words).collect()}
    assert found == expected(counts)


@pytest.mark.parametrize("chunk", [8192, 7])
def test_random_words(spark, monkeypatch, chunk):
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    rng = random.Random(chunk)
    counts = {}
    for _ in range(25):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(7, 12)))
        for n in (2000, 150, 12, 1):
            counts.setdefault(word, n + rng.randint(0, 3))
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + "b" + word[i + 1 :], word[:i] + "a" + word[i:], word[:i] + word[i + 1 :]])
            if len(word) < 7:
                break
    check(spark, counts)


def test_ties_runs_and_long_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BAND", 8)
    long = "abcdefgh" * 30
    check(spark, {
        "aaaaaaa": 3, "aaaaaaaa": 30, "aaaaaaaaa": 300, "aaaaaaab": 30, "baaaaaaa": 30, "aaaabaaa": 1,
        long: 100, long + "x": 5, long[1:]: 1, "zzzzzzzzz": 2,
    })


def test_vocabulary(spark, monkeypatch):
    texts = ["Straßburg STRASSEN strassen, strassen1strassen", None, "", "ÉCOLIERS écoliers", "short " * 5, "once-upon xyzxyzxyz",
             "word" * 3 + " " + " ".join(["letters"] * 50_000)]
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 7)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == {w: n for w, n in counts.items() if n >= 2}


def test_empty(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling.spelling_forms(spelling.vocabulary(nothing)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_forms(nothing, ratio=1)
