"""Exact duplicates against a grouping in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

from ledgerlane.llm.exact_dedup import FREQUENT, exact_duplicates

SCHEMA = "doc_id long, text string, row string, first string, group_size string"


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row[0])
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        for i in ids:
            out[i, min(known, default=None), len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


def check(spark, rows):
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected(rows)
    kept = [r for r in found if r.kept]
    assert Counter(r.text_sha256 for r in kept) == Counter({r.text_sha256: 1 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_odd_rows(spark):
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "a\x0bb", "A b", "x" * 300_000, "x" * 300_000, "a b "]
    rows = [(i, t, "r", None, "9") for i, t in enumerate(texts)]
    check(spark, rows + rows[:3] + [(None, "a b", None, None, None), (None, "alone", None, None, None)])


def test_frequent_and_rare_texts(spark):
    """A third of the rows are one text; most of the others are too rare for the counters."""
    n = 3 * FREQUENT
    rows = [(i, "hot" if i % 3 == 0 else f"text {i // 2}", None, None, None) for i in range(n)]
    check(spark, rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
