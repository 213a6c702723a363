"""Toxicity of documents from subword embeddings.

A passage is a bag of its words' character n-grams. Their embeddings are averaged and go into a
linear softmax; both are trained together. A misspelt word shares most n-grams with the word it
stands for, so it is caught without having been seen. One toxic passage makes a document
toxic, however long the rest is: the document's score is that of its worst passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.language_id import letter_scripts
from ledgerlane.llm.sampling import bounded_sample
from ledgerlane.llm.words import BLOCK_CHARS, blocks, code_points, cut_texts, pieces, runs

#: Training documents for each label, about.
PER_LABEL = 1000
#: Words in a passage.
PASSAGE_WORDS = 4
BUCKETS = 1 << 15
DIMENSIONS = 8
LENGTHS = (3, 4, 5)


@dataclass
class SubwordModel:
    embeddings: np.ndarray
    softmax: np.ndarray  # weights of the two classes, and their bias in the last row

    def subword_margins(self) -> np.ndarray:
        """How much each subword speaks for label 1; a passage's margin is the mean, plus the bias."""
        return self.embeddings @ (self.softmax[:-1, 1] - self.softmax[:-1, 0])

    def bias(self) -> float:
        return float(self.softmax[-1, 1] - self.softmax[-1, 0])


def whole_passages(text: str) -> Iterator[str]:
    """A long text in lower case and in pieces of bounded size, none of which ends within a passage."""
    if len(text) <= BLOCK_CHARS:
        yield text
        return
    rest = ""
    for piece in pieces(text.lower()):
        held = rest + piece
        starts, _ = runs(letter_scripts()[code_points(held)] > 0)
        over = len(starts) % PASSAGE_WORDS
        cut = int(starts[-over]) if over else len(held)
        yield held[:cut]
        rest = held[cut:]
    yield rest


def subwords(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of some texts, the passage of each, and the text of each passage.

    Words are runs of letters in lower case; their n-grams include the word's ends.
    """
    lowered = [(t or "").lower() for t in texts]
    chars = code_points("\n" + "\n".join(lowered) + "\n")
    letters = letter_scripts()[chars] > 0
    chars = np.where(letters, chars, 0).astype(np.uint32)
    starts, _ = runs(letters)
    offsets = np.cumsum([1] + [len(t) + 1 for t in lowered])
    first_word = np.searchsorted(starts, offsets)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(first_word))
    in_text = np.arange(len(starts)) - first_word[text_of_word]
    passage_starts = np.flatnonzero(in_text % PASSAGE_WORDS == 0)
    passage_of_word = np.cumsum(in_text % PASSAGE_WORDS == 0) - 1
    # The character before a word belongs to it.
    place = np.cumsum(np.append(letters[1:] & ~letters[:-1], False)) - 1
    buckets, passages = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    inside = np.append(0, np.cumsum(~letters))
    for n in LENGTHS:
        if len(chars) < n or not len(starts):
            continue
        m = len(chars) - n + 1
        mixed = np.full(m, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ chars[k : k + m]) * np.uint32(0x01000193)
        # All characters but the first and last must be letters.
        whole = np.flatnonzero(inside[n - 1 : n - 1 + m] == inside[1 : 1 + m])
        buckets.append(((mixed[whole] ^ (mixed[whole] >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int64))
        passages.append(passage_of_word[place[whole]])
    return np.concatenate(buckets), np.concatenate(passages), text_of_word[passage_starts]


def _means(margins: np.ndarray, found: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The mean margin of each passage's subwords, worked out some passages at a time."""
    out = np.zeros(len(sizes))
    for a in range(0, len(sizes), 1 << 16):
        own = slice(a, a + (1 << 16))
        part = margins[found[starts[a] : starts[own][-1] + sizes[own][-1]]]
        out[own] = np.add.reduceat(part, starts[own] - starts[a]) / sizes[own]
    return out


def fit(found: np.ndarray, sizes: np.ndarray, documents: np.ndarray, labels: np.ndarray, epochs: int = 14) -> SubwordModel:
    """Train embeddings and softmax together on the passages of labelled documents.

    ``found`` has the subwords of all passages in turn, ``sizes`` the number of each passage's
    (at least one) and ``documents`` its document, as a place in ``labels``.

    At first every passage has its document's label. Later each document is represented by
    its worst passage alone, which in a toxic one is the passage that made it so.
    """
    rng = np.random.default_rng(8)
    embeddings, softmax = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS + 1, 2))
    state = [np.zeros_like(embeddings), np.zeros_like(embeddings), np.zeros_like(softmax), np.zeros_like(softmax)]
    starts, step = np.cumsum(sizes) - sizes, 0
    for epoch in range(epochs):
        chosen = np.arange(len(sizes))
        if epoch >= 2:
            margin = _means(SubwordModel(embeddings, softmax).subword_margins(), found, starts, sizes)
            order = np.lexsort((-margin, documents))
            rank = np.arange(len(order)) - np.searchsorted(documents[order], documents[order])
            # Of clean documents the three worst, so that their many passages don't add up to an alarm.
            chosen = order[rank < np.where(labels[documents[order]] == 1, 1, 3)]
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // (64 if epoch >= 2 else 1024))):
            used = np.concatenate([found[starts[i] : starts[i] + sizes[i]] for i in batch])
            at = np.repeat(np.arange(len(batch)), sizes[batch])
            share = 1 / sizes[batch]
            mean = np.stack([np.bincount(at, embeddings[used, d], minlength=len(batch)) for d in range(DIMENSIONS)], axis=1) * share[:, None]
            logits = np.column_stack([mean, np.ones(len(batch))]) @ softmax
            likely = np.exp(logits - logits.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            error = likely - np.eye(2)[labels[documents[batch]]]
            grad_softmax = np.column_stack([mean, np.ones(len(batch))]).T @ error / len(batch) + 1e-4 * softmax
            back = (error @ softmax[:-1].T) * share[:, None] / len(batch)
            grad = np.stack([np.bincount(used, back[at, d], minlength=BUCKETS) for d in range(DIMENSIONS)], axis=1)
            step += 1
            for value, g, first, second in ((embeddings, grad, *state[:2]), (softmax, grad_softmax, *state[2:])):
                first += 0.1 * (g - first)
                second += 0.01 * (g**2 - second)
                value -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SubwordModel(embeddings, softmax)


def train(labelled: DataFrame, per_label: int = PER_LABEL) -> SubwordModel:
    """Learn the 0/1 column ``label`` from about ``per_label`` rows of each value.

    Without any label the model scores every text 0.5.
    """
    rows = labelled.where("label IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "label")
    sample = bounded_sample(rows, "label", per_label, seed=8, on=["doc_id"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, places = cut_texts(batch["text"].tolist(), whole_passages)
            found, sizes = [], []
            for a, b in blocks(parts):
                bucket, passage, text = subwords(parts[a:b])
                bucket = bucket[np.argsort(passage, kind="stable")].astype(np.uint16)
                size = np.bincount(passage, minlength=len(text))
                cuts = np.searchsorted(text, np.arange(1, b - a))
                ends = np.append(0, np.cumsum(size))[cuts]
                found += [x.tobytes() for x in np.split(bucket, ends)]
                sizes += [x.astype(np.uint32).tobytes() for x in np.split(size, cuts)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype(str).array,
                    "label": batch["label"].array,
                    "subwords": [b"".join(found[a:b]) for a, b in zip(places, places[1:])],
                    "sizes": [b"".join(sizes[a:b]) for a, b in zip(places, places[1:])],
                }
            )

    rows = sample.mapInPandas(extract, "doc_id string, label int, subwords binary, sizes binary").toPandas()
    rows = rows.sort_values(["doc_id", "subwords"])
    sizes = np.frombuffer(b"".join(rows["sizes"]), np.uint32).astype(np.int64)
    if not len(sizes):
        return SubwordModel(np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS + 1, 2)))
    documents = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows["sizes"]])
    return fit(np.frombuffer(b"".join(rows["subwords"]), np.uint16), sizes, documents, rows["label"].to_numpy(int))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is for the worst passage.

    A text without letters, or a null, gets the score of an empty passage. A column named score
    is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.subword_margins(), model.bias()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        (margins, bias), out = known.value, [np.zeros(0)]
        parts, places = cut_texts(texts.tolist(), whole_passages)
        for a, b in blocks(parts):
            bucket, passage, text = subwords(parts[a:b])
            size = np.bincount(passage, minlength=len(text))
            margin = np.bincount(passage, margins[bucket], minlength=len(text)) / np.maximum(size, 1)
            worst = np.full(b - a, -np.inf)
            np.maximum.at(worst, text, margin)
            out.append(worst)
        worst = np.maximum.reduceat(np.concatenate(out), places[:-1]) if len(parts) else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(-np.clip(np.where(np.isinf(worst), 0, worst) + bias, -30, 30))))

    return docs.withColumn("score", score("text"))
