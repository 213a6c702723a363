"""Language of mixed-language text, word by word.

A word's script leaves only the languages written in it. Each of those gets a score for the
word from its character trigrams; a Viterbi path over the words, with a penalty for switching,
then labels the spans of each language.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.sampling import bounded_sample
from ledgerlane.llm.words import blocks, code_points, cut_texts, runs

UNKNOWN = "und"
#: Training documents for each language, about.
PER_LANGUAGE = 2000
#: What changing the language between two words costs, in natural logarithms of probability.
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 15

#: First code point of each range of letters and its script; a range ends where the next begins.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "other"), (0x20000, "Han"),
)
_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def letter_scripts() -> np.ndarray:
    """For each code point the number of its script, or 0 if it is no letter."""
    starts = np.array([s for s, _ in SCRIPTS])
    numbers = np.array([1 + _NAMES.index(n) for _, n in SCRIPTS], np.uint8)
    points = np.arange(sys.maxunicode + 1)
    letters = np.fromiter((chr(i).isalpha() for i in points), bool, len(points))
    return np.where(letters, numbers[np.searchsorted(starts, points, side="right") - 1], 0).astype(np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability of each trigram bucket in each language
    written_in: np.ndarray  # whether a script (by number) is used for a language


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The script of each character, and the bucket of the trigram around it."""
    chars = code_points(text)
    scripts = letter_scripts()[chars]
    chars = np.where(scripts > 0, chars, 0).astype(np.uint32)
    padded = np.concatenate([[0], chars, [0]]).astype(np.uint32)
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + chars * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    return scripts, (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def lower_letters(text: str) -> str:
    """The text in lower case, with every character in its place. One that would become several stays."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(x if len(x := c.lower()) == 1 else c for c in text)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            trigrams, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(_NAMES) + 1, np.int64)
            texts = texts.tolist()
            for a, b in blocks(texts):
                script, bucket = _trigrams(lower_letters("\n".join(texts[a:b])))
                trigrams += np.bincount(bucket[script > 0], minlength=BUCKETS)
                scripts += np.bincount(script, minlength=len(scripts))
            # Scripts are counted below 0, to go with the trigrams.
            found, used = np.flatnonzero(trigrams), np.flatnonzero(scripts[1:]) + 1
            keys, counts = np.concatenate([found, -used]), np.concatenate([trigrams[found], scripts[used]])
            yield pd.DataFrame({"lang": lang, "key": keys, "n": counts})


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn the languages in ``lang`` from about ``per_language`` rows of each with a text."""
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sample = bounded_sample(rows, "lang", per_language, seed=6, on=["doc_id"]).select("lang", "text")
    counted = sample.mapInPandas(_count, "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    counts = counted.toPandas()
    languages = sorted(set(counts["lang"]))
    trigrams, scripts = np.full((BUCKETS, len(languages)), 0.5), np.zeros((len(_NAMES) + 1, len(languages)))
    place = counts["lang"].map(languages.index).to_numpy(int)
    key, n = counts["key"].to_numpy(), counts["n"].to_numpy()
    trigrams[key[key >= 0], place[key >= 0]] += n[key >= 0]
    scripts[-key[key < 0], place[key < 0]] = n[key < 0]
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), share > 0.01)


def best_path(scores: list[np.ndarray], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """For each document's word scores (words x languages) the best language of each word."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(scores)
    order = sorted((i for i in range(len(scores)) if len(scores[i])), key=lambda i: len(scores[i]))
    while order:
        # Documents of like length take their steps together, within a bound on their words.
        longest = len(scores[order[-1]])
        group, order = order[-max(1, min(256, (1 << 19) // longest)) :], order[: -max(1, min(256, (1 << 19) // longest))]
        padded = np.zeros((longest, len(group), scores[group[0]].shape[1]), np.float32)
        for k, i in enumerate(group):
            padded[: len(scores[i]), k] = scores[i]
        best = np.zeros(padded.shape[:2], np.int16)
        stays = np.ones(padded.shape, bool)
        value = padded[0].astype(np.float64)
        for t in range(1, longest):
            best[t] = value.argmax(axis=1)
            switched = value.max(axis=1, keepdims=True) - penalty
            stays[t] = value >= switched
            value = np.maximum(value, switched) + padded[t]
        path, rows = np.zeros(padded.shape[:2], int), np.arange(len(group))
        path[-1] = value.argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            path[t - 1] = np.where(stays[t, rows, path[t]], path[t], best[t])
        for k, i in enumerate(group):
            out[i] = path[: len(scores[i]), k]
    return out


def label_texts(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
    """The main language of each text, its share of the letters, and the spans of each language."""
    if not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    starts, ends, scores, known = [], [], [], []
    parts, places = cut_texts(texts)
    for a, b in blocks(parts):
        lowered = [lower_letters(t) for t in parts[a:b]]
        script, bucket = _trigrams("\n".join(lowered))
        first, end = runs(script > 0)
        value = model.scores[bucket] * (script > 0)[:, None]
        # An even number of bounds: every other sum is that of a word.
        bounds = np.stack([first, end], axis=1).ravel()
        word = np.add.reduceat(np.vstack([value, value[:1]]), bounds, axis=0)[::2] if len(bounds) else value[:0]
        written = model.written_in[script[first]]
        word = np.where(written | ~written.any(axis=1, keepdims=True), word * written.any(axis=1, keepdims=True), -1e6)
        offsets = np.cumsum([0] + [len(t) + 1 for t in lowered])
        cuts = np.searchsorted(first, offsets)
        for k in range(b - a):
            part = slice(cuts[k], cuts[k + 1])
            starts.append(first[part] - offsets[k])
            ends.append(end[part] - offsets[k])
            scores.append(word[part])
            known.append(written[part].any(axis=1))
    # Words of a text that was cut go together again, at their places in the whole.
    for i in np.flatnonzero(np.diff(places) > 1):
        at = 0
        for k in range(places[i], places[i + 1]):
            starts[k], ends[k], at = starts[k] + at, ends[k] + at, at + len(parts[k])
    starts, ends, scores, known = (
        [x[a] if b - a == 1 else np.concatenate(x[a:b]) for a, b in zip(places, places[1:])]
        for x in (starts, ends, scores, known)
    )
    out = []
    for first, end, known_word, path in zip(starts, ends, known, best_path(scores), strict=True):
        if not len(path):
            out.append((UNKNOWN, 0.0, []))
            continue
        letters = np.bincount(path, weights=(end - first) * known_word, minlength=len(model.languages))
        main = int(letters.argmax())
        change = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
        last = np.append(change[1:], len(path)) - 1
        spans = [(int(first[i]), int(end[j]), model.languages[path[i]]) for i, j in zip(change, last, strict=True)]
        out.append((model.languages[main], float(letters[main] / (end - first).sum()), spans))
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and spans (start, end and language of each stretch of text).

    lang_pred is the language with the most letters, score its share of all letters. A text that
    is null or has no letter is ``und`` with score 0 and no span; so is every text if the model
    knows no language. Letters of a script that no known language uses count for none. Columns
    with these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        found = []
        for a in range(0, len(texts), 2000):
            found += label_texts(texts.iloc[a : a + 2000].tolist(), known.value)
        return pd.DataFrame(found, columns=["lang_pred", "score", "spans"])

    rows = F.struct(*docs.drop("lang_pred", "score", "spans").columns)
    return docs.select(rows.alias("row"), label("text").alias("labelled")).select("row.*", "labelled.*")
