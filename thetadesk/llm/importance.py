"""Draws documents that resemble a target collection, by importance resampling.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. An array holds
for each bucket how much more frequent its features are in the target than in the corpus; a
document weighs as much as its features on average. Noise from its id is added to the weight,
and the documents with the highest sums are drawn, which draws without replacement in
proportion to the weights. The lowest sum that is drawn is found by bisection: each step counts the
stored documents at or above some thresholds, so that only the drawn ones are ever sorted.
"""

from __future__ import annotations

from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.batches import map_texts
from thetadesk.llm.textbytes import ALPHANUMERIC, ASCII_LOWER, Slice, slices
from thetadesk.operators.sequence import global_sequence
from thetadesk.sources.sinks import checkpointed

BUCKETS = 10_000
#: Longer words are hashed one by one.
SHORT = 32
#: Thresholds that one count tries.
TRIED = 32


def crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


TABLE = crc_table()


def continue_crc(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of bytes of which ``before`` is the CRC-32, followed by ``data[start:end]``."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    state = ~before[order]
    long = int(np.searchsorted(-lengths, -SHORT))
    for k in range(long):
        state[k] = ~np.uint32(crc32(data[starts[k] : starts[k] + lengths[k]], int(~state[k])))
    for step in range(SHORT):
        stop = int(np.searchsorted(-lengths, -step))
        if stop <= long:
            break
        part = state[long:stop]
        state[long:stop] = TABLE[(part ^ data[starts[long:stop] + step]) & np.uint32(255)] ^ (part >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def features(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and pairs of words, the text of each, and the words of each text."""
    starts, ends, at = piece.words(ALPHANUMERIC)
    text = np.repeat(np.arange(piece.rows), np.diff(at))
    if not len(starts):
        return starts, text, np.diff(at)
    data = ASCII_LOWER[piece.data]
    words = continue_crc(np.zeros(len(starts), np.uint32), data, starts, ends)
    first = np.flatnonzero(text[1:] == text[:-1])
    space = np.zeros(len(first), np.int64)
    spaced = continue_crc(words[first], np.array([0x20], np.uint8), space, space + 1)
    pairs = continue_crc(spaced, data, starts[first + 1], ends[first + 1])
    return np.concatenate((words, pairs)) % np.uint32(BUCKETS), np.concatenate((text, text[first])), np.diff(at)


def count_buckets(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in slices(batch.column(0)):
                total += np.bincount(features(piece)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # never more than BUCKETS rows
        out[row["bucket"]] = row["n"]
    return out


def fit(corpus: DataFrame, target: DataFrame, text_col: str = "text") -> np.ndarray:
    """The gain of each bucket: a thousand times the logarithm of how much more frequent its
    features are in the target texts than in the corpus, with one more feature in each bucket."""
    s, t = count_buckets(corpus, text_col), count_buckets(target, text_col)
    up, down = float(s.sum() + BUCKETS), float(t.sum() + BUCKETS)
    return np.array([floor(1000 * log((b + 1.0) * up / ((a + 1.0) * down))) for a, b in zip(s.tolist(), t.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words``, ``n_features`` and ``weight`` (the mean gain of its features, 0 without any) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def compute(texts):
        words, counts, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for piece in slices(texts):
            bucket, text, n_words = features(piece)
            words.append(n_words)
            counts.append(np.bincount(text, minlength=piece.rows))
            # Sums of whole numbers below 2 ** 53 are exact in doubles.
            sums.append(np.bincount(text, weights=shared.value[bucket], minlength=piece.rows).astype(np.int64))
        n = np.concatenate(counts)
        return [pa.array(np.concatenate(words)), pa.array(n), pa.array(np.concatenate(sums) // np.maximum(n, 1))]

    return map_texts(docs, compute, "n_words long, n_features long, weight long", id_col, text_col)


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, always the same for one id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(place)))


def highest_reached(rows: DataFrame, column: str, wanted: int) -> int:
    """The largest whole number that at least ``wanted`` of the rows reach in ``column``."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        tried = sorted({low + 1 + (high - low - 1) * k // (TRIED - 1) for k in range(TRIED)})
        counts = rows.agg(*[F.count_if(F.col(column) >= value) for value in tried]).first()
        reached = [value for value, n in zip(tried, counts) if n >= wanted]
        missed = [value for value, n in zip(tried, counts) if n < wanted]
        low, high = max(reached, default=low), min(missed, default=high + 1) - 1
    return low


def draw(weighed: DataFrame, percent: int, seed: int, min_words: int = 20, id_col: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score`` (weight and noise) and ``rank`` (1 for the highest score; null if not drawn).

    Of the documents with at least ``min_words`` words the given percentage is drawn, rounded
    down. Equal scores go by the smaller id (a whole number), a null id before others; which of several
    rows of one id and score are drawn is left open, but never more than asked for. Needs
    ``spark.checkpoint.dir``.
    """
    scored = weighed.withColumn("score", F.col("weight") + noise(id_col, seed))
    # Grows as the id falls, without the overflow of a negative sign.
    scored = scored.withColumn("_turn", F.bitwise_not(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))))
    stored = checkpointed(scored.withColumn("_row", F.monotonically_increasing_id()), required=True)
    enough = stored.filter(F.col("n_words") >= min_words)
    wanted = enough.count() * percent // 100
    nobody = stored.withColumn("rank", F.lit(None).cast("long")).drop("_turn", "_row")
    if not wanted:
        return nobody
    lowest = highest_reached(enough, "score", wanted)
    above, tied = enough.filter(F.col("score") > lowest), enough.filter(F.col("score") == lowest)
    last = highest_reached(tied, "_turn", wanted - above.count())
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("_turn") >= last)))
    order = stored.filter(drawn).withColumns({"_score": -F.col("score"), "_turn": F.bitwise_not("_turn")})
    ranked = global_sequence(order, ["_score", "_turn", "_row"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(nobody.columns).unionByName(nobody.filter(~drawn))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those that resemble ``target`` with higher chances.

    One row per document: ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Null and
    empty texts have no features and weigh 0. Repeated rows count each. Empty tables are allowed:
    without target texts all features count alike but for their frequency in the corpus.
    """
    return draw(weigh(docs, fit(docs, target, text_col), id_col, text_col), percent, seed, id_col=id_col)
