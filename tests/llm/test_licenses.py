"""License phrases against a plain search, and notices with edits."""

import re

from ledgerlane.llm.license_texts import NOTICES, PHRASES
from ledgerlane.llm.licenses import scan_licenses


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def phrases_in(text):
    found, w = [], words(text)
    for phrase in PHRASES:
        p = phrase.split()
        found += [(i, i + len(p) - 1, phrase) for i in range(len(w)) if w[i : i + len(p)] == p]
    return len(w), sorted(found)


def scan(spark, texts, **kw):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash int, found string")
    rows = scan_licenses(docs.repartition(3), **kw).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.n_words, [tuple(f) for f in r.found]) for r in rows}


def test_phrases(spark):
    texts = [
        None, "", "license", "MIT License", "the MIT-license, mit license! (mit\nlicense)", "permit license mit licensed",
        "GNU Lesser General Public License; general public General PUBLIC license", "mit 1license émit license",
        "Licensed under CC BY-NC 4.0 or CC BY", "filler " * 40_000 + "Apache License " * 3 + "end " * 9_000, "MIT License",
        "general public license " * 20_000,
    ]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        n, places = phrases_in(text)
        assert got[i][0] == n
        assert sorted(f[:3] for f in got[i][1]) == places
        assert all(f[3:] == (PHRASES[f[2]], 1.0) for f in got[i][1])


def test_notices_with_edits(spark):
    notice = NOTICES["apache"].split()
    start = ["lorem", "ipsum"] * 30
    edited = notice[:9] + ["really"] + notice[9:]
    half = notice[: len(notice) // 2]
    texts = [" ".join(start + x + start) for x in (notice, edited, half, notice + start + notice)] + [NOTICES["gpl"]]
    got = scan(spark, texts)
    notices = [[f for f in got[i][1] if f[2] in NOTICES] for i in range(5)]
    n = len(words(NOTICES["apache"]))
    assert notices[0] == [(60, 59 + n, "apache", "apache", 1.0)]
    assert notices[1][0][:4] == (60, 60 + n, "apache", "apache") and 0.75 <= notices[1][0][4] < 1
    assert notices[2] == []
    assert [f[0] for f in notices[3]] == [60, 120 + n]
    assert notices[4][0][2:] == ("gpl", "gpl", 1.0)


def test_repeated_and_null_keys(spark):
    docs = spark.createDataFrame([(1, "mit license"), (1, "mit license"), (None, "bsd license"), (None, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_words, len(r.found)) for r in scan_licenses(docs).collect())
    assert rows == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert scan_licenses(docs.where("false")).count() == 0
