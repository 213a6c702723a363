"""Language, quality and toxicity: held-out accuracy on the corpus, and odd rows."""

import numpy as np
import pytest

from ledgerlane.llm import language_id, quality, queries, toxicity
from ledgerlane.llm.words import cut_texts

#: Texts that every scorer must take: null, empty, without letters, very long, repeated.
ODD = [(1, None), (2, ""), (3, "12 34 !?"), (4, "the house " * 50_000), (4, "the house " * 50_000), (None, "\x00 ퟿ \U0001f600")]
ODD_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def corpus(data_dir):
    return f"{data_dir}/sf0.01"


def held_out_scores(spark, corpus, scored, label):
    labels = spark.read.parquet(f"{corpus}/labels.parquet").where(f"{label} IS NOT NULL").select("doc_id", label).distinct()
    rows = scored.where("held_out").join(labels, "doc_id").select("score", label).collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def chance_of_order(scores, labels):
    """How likely a row with label 1 has a higher score than one with label 0."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_languages_of_held_out_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang").distinct()
    found = queries.document_languages(spark, corpus).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id")
    rows = found.select("lang", "lang_pred").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_spans_of_mixed_text(spark):
    english = "the weather was nice and they went with their friends to the river that morning"
    german = "das Wetter war schön und sie gingen mit ihren Freunden zum Fluss an diesem Morgen"
    russian = "погода была хорошей и они пошли"
    docs = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, russian, "ru")], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    text = f"{english}. {german}! {russian}"
    found = language_id.identify_languages(spark.createDataFrame([(1, text, "x", 5)], "doc_id long, text string, row string, labelled int"), model).first()
    assert [text[s.start : s.end] for s in found.spans] == [english, german, russian]
    assert [s.lang for s in found.spans] == ["en", "de", "ru"]
    assert (found.row, found.labelled, found.lang_pred) == ("x", 5, "de")


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    scores = [rng.normal(0, 2, (n, 3)) for n in (1, 4, 6, 6)]
    for path, own in zip(language_id.best_path(scores, penalty=1.5), scores, strict=True):
        every = np.stack(np.meshgrid(*[range(3)] * len(own), indexing="ij"), axis=-1).reshape(-1, len(own))
        totals = own[np.arange(len(own)), every].sum(axis=1) - 1.5 * (every[:, 1:] != every[:, :-1]).sum(axis=1)
        assert own[np.arange(len(own)), path].sum() - 1.5 * (path[1:] != path[:-1]).sum() == pytest.approx(totals.max(), abs=1e-4)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    model = language_id.train(spark.createDataFrame([(1, "the house", "en"), (2, None, "de")], "doc_id long, text string, lang string"))
    found = [(r.doc_id, r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()]
    assert found == [(1, "und", 0), (2, "und", 0), (3, "und", 0), (4, "en", 1), (4, "en", 1), (None, "und", 0)]
    assert language_id.identify_languages(docs.limit(0), model).collect() == []
    nothing = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, corpus):
    scores, labels = held_out_scores(spark, corpus, queries.document_quality(spark, corpus), "quality")
    assert chance_of_order(scores, labels) > 0.8


def test_toxicity_of_held_out_documents(spark, corpus):
    scores, labels = held_out_scores(spark, corpus, queries.document_toxicity(spark, corpus), "toxic")
    assert chance_of_order(scores, labels) > 0.95
    assert ((scores >= 0.5) == labels).mean() > 0.95


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(4)
    model = quality.FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    used, values = np.array([1, 4, 7]), np.array([0.5, 2.0, -1.0])
    pairs = sum(values[i] * values[j] * model.vectors[used[i]] @ model.vectors[used[j]] for i in range(3) for j in range(i))
    expected = 0.5 + values @ model.weights[used] + pairs
    assert model.margins(np.zeros(3, int), used, values, 1) == pytest.approx([expected])


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, k, "s") for k, r in enumerate(ODD)], f"{ODD_SCHEMA}, n int, score string")
    labelled = spark.createDataFrame(
        [(i, "bad word here" if i % 2 else "kind text there", i % 2, None) for i in range(40)] + [(90, None, 1, 3), (91, "x", None, 3)],
        "doc_id long, text string, label int, n int",
    )
    trained = [
        quality.score_quality(docs, quality.train(labelled, ["n"]), ["n"]),
        toxicity.score_toxicity(docs, toxicity.train(labelled)),
        quality.score_quality(docs, quality.train(labelled.limit(0), ["n"]), ["n"]),
        toxicity.score_toxicity(docs, toxicity.train(labelled.limit(0))),
    ]
    for found in trained:
        rows = found.collect()
        assert [r.doc_id for r in rows] == [r[0] for r in ODD]
        assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in trained[2].collect() + trained[3].collect()} == {0.5}


def test_a_misspelt_word_is_caught(spark):
    """Made-up words stand for insults; the misspelt ones are not among the training texts."""
    clean = ["the river runs by the old mill", "we read books every evening", "market prices fell again today"]
    rows = [(i, f"{clean[i % 3]} {'you grumblefink' if i % 2 else ''} {clean[(i + 1) % 3]}", i % 2) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    tests = [(1, "we read books every grumblefinck evening"), (2, "we read the old books today")]
    found = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(tests, ODD_SCHEMA), model).collect()]
    assert found[0] > 0.5 > found[1]


def test_letters_without_a_single_lower_case_do_not_change_the_rest():
    text = "THE PEOPLE OF İSTANBUL"
    assert language_id.lower_letters(text) == "the people of İstanbul"
    assert language_id.lower_letters("ÀB") == "àb"


@pytest.fixture()
def long_text():
    words = "The people went to the river, und sie gingen nach Hause! İstanbul 12 погода была хорошей".split(" ")
    return "  ".join(np.random.default_rng(5).choice(words, 60_000).tolist())


def test_long_texts_are_labelled_as_a_whole(spark, monkeypatch, long_text):
    rows = [("the people went to the river", "en"), ("und sie gingen nach Hause", "de"), ("погода была хорошей", "ru")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model, texts = language_id.train(docs), ["the river", long_text, None, long_text[:999]]
    found = language_id.label_texts(texts, model)
    assert len(cut_texts([long_text])[0]) > 2
    monkeypatch.setattr(language_id, "cut_texts", lambda texts: cut_texts(texts, lambda text: [text]))
    assert found == language_id.label_texts(texts, model)


def test_long_texts_are_cut_between_passages(long_text):
    parts = list(toxicity.whole_passages(long_text))
    assert len(parts) > 2 and "".join(parts) == long_text.lower()
    bucket, passage, _ = toxicity.subwords([long_text])
    whole = sorted(zip(passage.tolist(), bucket.tolist()))
    found, before = [], 0
    for part in parts:
        bucket, passage, text = toxicity.subwords([part])
        found += zip((passage + before).tolist(), bucket.tolist())
        before += len(text)
    assert sorted(found) == whole
