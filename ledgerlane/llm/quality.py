"""Quality of documents by a factorisation machine.

Hashed words, statistics of the text's structure and columns that describe the document are all
features of one model. Besides a weight, each feature has a short vector; the product of two
vectors is the weight of the pair. The sum over all pairs takes linear time, as half of the
squared sum of the vectors less the sum of their squares.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.sampling import bounded_sample
from ledgerlane.llm.words import blocks, code_points, mix, word_hashes

#: Training documents for each label, about.
PER_LABEL = 2000
WORD_BUCKETS = 1 << 14
LEVELS = 16
STATISTICS = (
    "length", "word length", "capitals", "digits", "punctuation", "symbols", "white space", "line length",
    "distinct words", "most frequent word",
)
MAX_METADATA = 8
FEATURES = WORD_BUCKETS + LEVELS * (len(STATISTICS) + MAX_METADATA)
FACTORS = 4

_PUNCTUATION = np.isin(np.arange(128), [ord(c) for c in ".,;:!?'\"()-"])
_U = np.uint64


@dataclass
class FactorisationMachine:
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, FACTORS)))

    def margins(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """The score before the sigmoid of each of ``n`` documents, given its features by row."""
        out = self.bias + np.bincount(rows, values * self.weights[features], minlength=n)
        for f in range(self.vectors.shape[1]):
            part = values * self.vectors[features, f]
            out += (np.bincount(rows, part, minlength=n) ** 2 - np.bincount(rows, part**2, minlength=n)) / 2
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _levels(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 as levels that are finer near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * LEVELS, LEVELS - 1).astype(int)


def _logs(size: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + np.maximum(size, 0)), LEVELS - 1).astype(int)


def features(texts: Sequence[str | None], metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of each feature of some texts; ``metadata`` has numbers or NaN per text.

    The different words of a text share a length of 1, however many they are.
    """
    n = len(texts)
    words, offsets = word_hashes(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    # Row above, hash below: each word of a text once, with its number of occurrences
    keys = np.sort((owner.astype(_U) << _U(40)) | (words >> _U(24)))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    times = np.diff(np.append(starts, len(keys)))
    rows = (keys[starts] >> _U(40)).astype(int)
    different = np.bincount(rows, minlength=n)
    buckets = (mix(keys[starts] & _U((1 << 40) - 1)) % _U(WORD_BUCKETS)).astype(int)
    most = np.zeros(n)
    np.maximum.at(most, rows, times)

    sizes = np.array([len(t or "") for t in texts])
    chars = code_points("\n".join(t or "" for t in texts))
    place = np.repeat(np.arange(n), sizes + 1)[: len(chars)]
    ascii_ = np.where(chars < 128, chars, 0)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(place[mask], minlength=n) / np.maximum(sizes, 1)

    n_words = np.diff(offsets)
    punctuation = _PUNCTUATION[ascii_]
    digits = (ascii_ >= 48) & (ascii_ <= 57)
    capitals = (ascii_ >= 65) & (ascii_ <= 90)
    small = (ascii_ >= 97) & (ascii_ <= 122)
    symbols = (ascii_ > 32) & ~(punctuation | digits | capitals | small)
    lines = np.bincount(place[chars == 10], minlength=n) + 1
    levels = [
        _logs(sizes), _logs(sizes / np.maximum(n_words, 1)), _levels(share(capitals)), _levels(share(digits)),
        _levels(share(punctuation)), _levels(share(symbols)), _levels(share((chars == 32) | (chars == 10))),
        _logs(sizes / lines), _levels(different / np.maximum(n_words, 1)), _levels(most / np.maximum(n_words, 1)),
    ]
    out = [(rows, buckets, 1 / np.sqrt(different[rows]))]
    for k, level in enumerate(levels):
        out.append((np.arange(n), WORD_BUCKETS + k * LEVELS + level, np.full(n, 0.5)))
    for k in range(metadata.shape[1]):
        has = np.flatnonzero(~np.isnan(metadata[:, k]))
        level = _logs(metadata[has, k])
        out.append((has, WORD_BUCKETS + (len(levels) + k) * LEVELS + level, np.full(len(has), 0.5)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _numbers(columns: Sequence[pd.Series], n: int) -> np.ndarray:
    return np.array([pd.to_numeric(c).to_numpy(float, na_value=np.nan) for c in columns]).reshape(len(columns), n).T


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, steps: int = 800) -> FactorisationMachine:
    """Fit by Adam on the log loss, in ``steps`` batches at least. ``rows`` must ascend."""
    rng = np.random.default_rng(7)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias, table = np.log(share / (1 - share)), np.zeros((FEATURES, 1 + FACTORS))
    table[:, 1:] = rng.normal(0, 0.05, (FEATURES, FACTORS))
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    batches = max(1, len(labels) // 64)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(rng.permutation(len(labels)), batches):
            own = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in batch])
            at = np.repeat(np.arange(len(batch)), np.diff(bounds)[batch])
            used, x = features[own], values[own]
            model = FactorisationMachine(bias, table[:, 0], table[:, 1:])
            error = sigmoid(model.margins(at, used, x, len(batch))) - labels[batch]
            grad = np.zeros_like(table)
            grad[:, 0] = np.bincount(used, error[at] * x, minlength=FEATURES)
            for f in range(1, 1 + FACTORS):
                part = x * table[used, f]
                rest = np.bincount(at, part, minlength=len(batch))[at] - part
                grad[:, f] = np.bincount(used, error[at] * x * rest, minlength=FEATURES)
            grad = grad / len(batch) + 1e-5 * table
            step += 1
            first = 0.9 * first + 0.1 * grad
            second = 0.99 * second + 0.01 * grad**2
            table -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            bias -= 0.02 * error.mean()
    return FactorisationMachine(float(bias), table[:, 0].copy(), table[:, 1:].copy())


def train(labelled: DataFrame, metadata: Sequence[str] = (), per_label: int = PER_LABEL) -> FactorisationMachine:
    """Learn the 0/1 column ``label`` from about ``per_label`` rows of each value.

    The features are worked out in tasks and fitted on the driver. Without any label the model
    scores every text 0.5.
    """
    rows = labelled.where("label IS NOT NULL").select("doc_id", "text", "label", *metadata)
    sample = bounded_sample(rows, "label", per_label, seed=7, on=["doc_id"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, numbers = batch["text"].tolist(), _numbers([batch[c] for c in metadata], len(batch))
            for a, b in blocks(texts):
                row, feature, value = features(texts[a:b], numbers[a:b])
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(1, b - a))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[a:b].astype(str).array,
                        "label": batch["label"].iloc[a:b].array,
                        "features": [x.astype(np.int32).tobytes() for x in np.split(feature[order], cuts)],
                        "amounts": [x.astype(np.float32).tobytes() for x in np.split(value[order], cuts)],
                    }
                )

    found = sample.mapInPandas(extract, "doc_id string, label int, features binary, amounts binary").toPandas()
    if not len(found):
        return FactorisationMachine()
    found = found.sort_values(["doc_id", "features"])
    parts = [np.frombuffer(x, np.int32) for x in found["features"]]
    row = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    amounts = np.frombuffer(b"".join(found["amounts"]), np.float32).astype(float)
    return fit(row, np.concatenate(parts), amounts, found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is.

    A null text counts as empty, and an empty text is scored by its structure. A null in a
    metadata column is left out of the sum. A column named score is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, *columns: pd.Series) -> pd.Series:
        numbers, out = _numbers(columns, len(texts)), [np.zeros(0)]
        for a, b in blocks(texts := texts.tolist()):
            out.append(sigmoid(known.value.margins(*features(texts[a:b], numbers[a:b]), b - a)))
        return pd.Series(np.concatenate(out))

    return docs.withColumn("score", score("text", *metadata))
