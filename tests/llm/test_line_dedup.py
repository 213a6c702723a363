"""Repeated lines against a count in plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerlane.llm.line_dedup import LEAST_DOCUMENTS, LEAST_LENGTH, kept_lines, pack_kept, without_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(doc_id if doc_id is not None else -(1 << 63))
    repeated = {k: max(ids) for k, ids in holders.items() if len(k) >= LEAST_LENGTH and len(ids) >= LEAST_DOCUMENTS}
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if repeated.get(key_of(x), doc_id) == doc_id]
        out[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def check(spark, rows, partitions=6):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_lines", "'x' AS h1", "2 AS lines")
    found = without_repeated_lines(docs.repartition(partitions)).collect()
    assert all(r.h1 == "x" and r.lines == 2 for r in found)
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found) == expected(rows)


@pytest.fixture
def small_batches(spark):
    """Few rows a batch, so that a line's documents lie in several batches and ranges."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, before)


def test_random_documents(spark, small_batches):
    rng = random.Random(3)
    pool = [f"made-up line number {i} " + "abcdefgh" * 4 for i in range(40)] + ["short line"]
    weights = [1 / (1 + i) for i in range(len(pool))]
    rows = []
    for i in range(250):
        lines = [rng.choice([str.upper, str, lambda x: f"\t{x} "])(x) for x in rng.choices(pool, weights, k=rng.randint(0, 6))]
        rows.append((rng.randint(0, 180), "\n".join(lines)))
    check(spark, rows)


def test_edges(spark):
    exact, short = "y" * LEAST_LENGTH, "z" * (LEAST_LENGTH - 1)
    rows = [(i, f"{exact}\n{short}\r\n\n{i}") for i in range(LEAST_DOCUMENTS)]
    rows += [(100 + i, "w" * 50) for i in range(LEAST_DOCUMENTS - 1)]
    rows += [(None, exact), (7, None), (8, ""), (9, "\n" * 1000), (9, "\n" * 1000), (10, (exact + "\n") * 20_000)]
    check(spark, rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_lines(docs).collect() == []


def test_bitmap_round_trip():
    text = "\n".join(map(str, range(30)))
    assert kept_lines(text, pack_kept([0, 9, 17])) == [str(i) for i in range(30) if i not in (0, 9, 17)]
    assert kept_lines(text, None) == text.split("\n")
