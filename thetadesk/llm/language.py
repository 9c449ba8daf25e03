"""Language identification that looks words up first and backs off to character n-grams.

A known word counts with its log frequency in each language. An unseen word counts with the
mean log frequency of its longest known character n-grams: those of five characters if any is
known, else of four, and so on down to single characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thetadesk.llm.batches import bounded_sample, filter_texts, map_texts
from thetadesk.llm.textbytes import LETTERS, Slice, slices, spans

UNDETERMINED = "und"
LONGEST = 5


@dataclass(frozen=True)
class LanguageModel:
    """``keys[0]`` holds the hashes of known words in order, ``keys[n]`` those of n-grams;
    ``logs`` has the log frequency of each in each of ``languages``."""

    languages: tuple[str, ...]
    keys: tuple[np.ndarray, ...]
    logs: tuple[np.ndarray, ...]


def ngrams(piece: Slice, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of the given words, and the word each belongs to."""
    chars = np.append(np.flatnonzero((piece.data & 0xC0) != 0x80), len(piece.data))
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    counts = np.maximum(last - first - n + 1, 0)
    word = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(word)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    return spans(sums, chars[at], chars[at + n]), word


def count_evidence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each word (``size`` 0) and n-gram (``size`` n) occurs in each language, in parts
    that remain to be summed."""

    def run(batches):
        for batch in batches:
            langs = np.asarray(batch.column(1).to_pylist(), dtype=object)
            for piece in slices(pc.utf8_lower(batch.column(0))):
                starts, ends, at = piece.words(LETTERS)
                lang = np.repeat(langs[piece.first : piece.first + piece.rows], np.diff(at))
                sums = piece.sums()
                for name in sorted(set(lang)):
                    a, b = starts[lang == name], ends[lang == name]
                    for size in range(LONGEST + 1):
                        found = ngrams(piece, sums, a, b, size)[0] if size else spans(sums, a, b)
                        keys, counts = np.unique(found, return_counts=True)
                        if len(keys):
                            yield pa.RecordBatch.from_pydict({"size": pa.array(np.full(len(keys), size, np.int32)), "key": keys.view(np.int64), "lang": [name] * len(keys), "n": counts})

    return docs.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(run, "size int, key long, lang string, n long")


def fit(labelled: DataFrame, most_docs: int = 8000, min_count: int = 2, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_each: int = 500) -> LanguageModel:
    """Learn from ``most_docs`` of the documents that have a language, and from ``least_each`` of
    each language that is too rare to have as many among them; from all if there are fewer. Words
    and n-grams that occur fewer than ``min_count`` times in them stay unknown. Without labelled
    documents the model knows no language."""
    known = labelled.filter(F.col(lang_col).isNotNull())
    ids = known.select(F.col(id_col).alias("_chosen"), F.col(lang_col).cast("string").alias("_lang"))
    sizes = {r["_lang"]: r["count"] for r in ids.groupBy("_lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), (), ())
    chosen = bounded_sample(ids.select("_chosen"), "_chosen", most_docs)
    rare = [name for name, n in sizes.items() if n * most_docs < least_each * sum(sizes.values())]
    if rare:
        place = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_chosen"), "_chosen"))
        more = ids.filter(F.col("_lang").isin(rare)).withColumn("_place", place).filter(F.col("_place") <= least_each)
        chosen = chosen.unionByName(more.select("_chosen"))
    sample = known.join(F.broadcast(chosen), F.col(id_col).eqNullSafe(F.col("_chosen")), "left_semi")
    each = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{k}") for k, name in enumerate(languages)]
    often = count_evidence(sample, text_col, lang_col).groupBy("size", "key").agg(*each, F.sum("n").alias("total")).filter(F.col("total") >= min_count)
    table = often.drop("total").toArrow()
    size, key = table.column("size").to_numpy(), table.column("key").to_numpy().view(np.uint64)
    counts = np.stack([table.column(f"n{k}").to_numpy() for k in range(len(languages))], axis=1).astype(np.float32)
    keys, logs = [], []
    for n in range(LONGEST + 1):
        rows = np.flatnonzero(size == n)
        rows = rows[np.argsort(key[rows])]
        keys.append(key[rows])
        logs.append(np.log((counts[rows] + 0.1) / (counts[rows].sum(axis=0) + 0.1 * len(rows) + 1)).astype(np.float32))
    return LanguageModel(languages, tuple(keys), tuple(logs))


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash stands in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def evidence(model: LanguageModel, piece: Slice) -> np.ndarray:
    """Summed log frequencies of the words of each text, a column for each language."""
    starts, ends, at = piece.words(LETTERS)
    out = np.zeros((piece.rows, len(model.languages)))
    if not len(starts):
        return out
    sums = piece.sums()
    names, first, inverse = np.unique(spans(sums, starts, ends), return_index=True, return_inverse=True)
    row, known = lookup(model.keys[0], names)
    logs = np.zeros((len(names), len(model.languages)), np.float32)
    logs[known] = model.logs[0][row[known]]
    unseen = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        if not len(unseen):
            break
        grams, word = ngrams(piece, sums, starts[first[unseen]], ends[first[unseen]], size)
        row, known = lookup(model.keys[size], grams)
        word, found = word[known], model.logs[size][row[known]]
        counts = np.bincount(word, minlength=len(unseen))
        for k in range(len(model.languages)):
            logs[unseen, k] = np.bincount(word, found[:, k], len(unseen)) / np.maximum(counts, 1)
        unseen = unseen[counts == 0]
    for k in range(len(model.languages)):
        total = np.concatenate(([0.0], np.cumsum(logs[inverse, k], dtype=np.float64)))
        out[:, k] = total[at[1:]] - total[at[:-1]]
    return out


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def classify(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its probability."""
    langs, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    if model.languages:
        for piece in slices(pc.utf8_lower(texts)):
            logs = evidence(model, piece)
            rows = slice(piece.first, piece.first + piece.rows)
            langs[rows] = np.asarray(model.languages, dtype=object)[logs.argmax(axis=1)]
            scores[rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(~plain):
        if not has_letter(texts[row].as_py()):
            langs[row], scores[row] = UNDETERMINED, 0.0
    return langs, scores


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (its probability, 0 to 1) of each document from its whole text.

    A text that is null or has no letter gets ``und`` and 0. Equal probabilities go to the
    first language by name. Repeated rows are each scored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        langs, scores = classify(shared.value, texts)
        return [pa.array(langs, pa.string()), pa.array(scores)]

    return map_texts(docs, compute, "lang_pred string, score double", id_col, text_col)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language is determined with a probability
    of at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(texts):
        langs, scores = classify(shared.value, texts.cast(pa.string()))
        return (langs != UNDETERMINED) & (scores >= least)

    return filter_texts(docs, identified, text_col)
