"""Toxicity scores from a support vector machine with a gap-weighted subsequence kernel.

The kernel compares two words by the three-letter subsequences they share; each letter that a
subsequence skips weakens it, so ``idxiot`` and ``i-d-i-o-t`` stay close to ``idiot``. Landmark
words span the kernel's feature space (Nyström), a linear machine is trained in it, and its
solution folds back into one weight for each subsequence. A text is as toxic as its worst word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.batches import bounded_sample, map_texts
from thetadesk.llm.textbytes import LETTERS, NOT_SPACE, Slice, slices, spans
from thetadesk.sources.sinks import checkpointed

DECAY = 0.6
#: Distances of the second and third letter of a subsequence from its first.
GAPS = [(a, b) for b in range(2, 6) for a in range(1, b)]
#: Longer runs of letters are read through overlapping windows of this length.
WINDOW = 24
#: Letter codes: a to z are 1 to 26, letters beyond ASCII share 27 to 31 by their last byte.
CODES = np.zeros(256, np.uint8)
CODES[97:123] = np.arange(1, 27)
CODES[0x80:0xC0] = 27 + np.arange(64) % 5
SAME = np.arange(256, dtype=np.uint8)
#: Subsequences that start a word count once more, as features of their own.
INITIAL = 1 << 15
FEATURES = 1 << 16
NORMS = np.sqrt([max(1e-9, sum(DECAY ** (2 * (b - 2)) * (max(0, n - b) + (n > b)) for _, b in GAPS)) for n in range(WINDOW + 1)])


#: How much more frequent a word that tells toxic texts is among them than among clean ones.
CLEARLY = 8


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one weight for each three-letter subsequence; ``threshold`` is the margin that scores 0.5."""

    weights: np.ndarray
    bias: float
    threshold: float
    slope: float


def letter_runs(piece: Slice) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The letters of all texts as codes, and the words among them as (starts, ends, text).

    Words come twice: as runs of letters, and joined across what may be inserted to hide them:
    signs inside a word, and single signs or spaces between single letters.
    """
    codes = CODES[piece.data]
    place = np.concatenate(([0], np.cumsum(codes > 0)))
    starts, ends, at = piece.words(LETTERS)
    text = np.repeat(np.arange(piece.rows), np.diff(at))
    if len(starts) < 2:
        return codes[codes > 0], [windows(place[starts], place[ends], text)]
    spaces = np.concatenate(([0], np.cumsum(~NOT_SPACE[piece.data])))
    single = place[ends] - place[starts] == 1
    joined = (text[1:] == text[:-1]) & ((spaces[starts[1:]] == spaces[ends[:-1]]) | (single[1:] & single[:-1] & (starts[1:] - ends[:-1] <= 3)))
    head = np.flatnonzero(np.concatenate(([True], ~joined)))
    tail = np.append(head[1:], len(starts)) - 1
    several = tail > head
    head, tail = head[several], tail[several]
    return codes[codes > 0], [windows(place[starts], place[ends], text), windows(place[starts[head]], place[ends[tail]], text[head])]


def windows(starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut long runs into windows that overlap by half."""
    if not len(starts) or (ends - starts).max() <= WINDOW:
        return starts, ends, text
    half = WINDOW // 2
    counts = np.maximum(1, -(-(ends - starts - half) // half))
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ends = np.repeat(starts, counts) + order * half, np.repeat(ends, counts)
    return starts, np.minimum(ends, starts + WINDOW), np.repeat(text, counts)


def kernel_sums(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum over the subsequences of each word, over the word's norm."""
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    letters = np.append(codes, np.zeros(8, np.uint8))[np.arange(lengths.sum()) + np.repeat(starts - at, lengths)].astype(np.int32)
    left = np.repeat(lengths, lengths) - (np.arange(len(letters)) - np.repeat(at, lengths))
    letters = np.append(letters, np.zeros(8, np.int32))
    total = np.zeros(len(left) + 1)
    for a, b in GAPS:
        n = len(left)
        feature = (letters[:n] << 10) | (letters[a : n + a] << 5) | letters[b : n + b]
        total[:-1] += np.where(left > b, weights[feature], 0) * DECAY ** (b - 2)
        initial = at[lengths > b]
        total[initial] += weights[feature[initial] | INITIAL] * DECAY ** (b - 2)
    summed = np.concatenate(([0.0], np.cumsum(total)))
    return (summed[at + lengths] - summed[at]) / NORMS[lengths]


def margins(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The margin of the worst word of each text; -1 for a text without words."""
    out = np.full(len(texts), -1.0)
    for piece in slices(pc.utf8_lower(texts)):
        codes, groups = letter_runs(piece)
        sums = Slice(codes, np.array([0, len(codes)])).sums(SAME)
        for starts, ends, text in groups:
            if len(starts):
                _, first, inverse = np.unique(spans(sums, starts, ends), return_index=True, return_inverse=True)
                value = (kernel_sums(codes, starts[first], ends[first], model.weights) + model.bias)[inverse]
                rows, begin = np.unique(text, return_index=True)
                rows += piece.first
                out[rows] = np.maximum(out[rows], np.maximum.reduceat(value, begin))
    return out


def distinct_words(sample: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """The words of at least three letters of each text, each once, with the text's id and label."""

    def run(batches):
        for batch in batches:
            for piece in slices(pc.utf8_lower(batch.column(1))):
                codes, groups = letter_runs(piece)
                raw = codes.tobytes()
                words = list({(t, raw[a:b]) for starts, ends, text in groups for a, b, t in zip(starts.tolist(), ends.tolist(), text.tolist()) if b - a > 2})
                row = pa.array([piece.first + t for t, _ in words], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array([w for _, w in words], pa.binary()), batch.column(2).take(row)], names=["id", "word", "label"])

    kind = sample.schema[id_col].dataType.simpleString()
    return sample.select(id_col, F.col(text_col).cast("string"), F.col(label_col).cast("int")).mapInArrow(run, f"id {kind}, word binary, label int")


def count_words(words: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Of each word: the ``toxic`` and ``clean`` texts that hold it, and its ``lead``, positive if it
    is over ``CLEARLY`` times more frequent among toxic texts. Labels needn't be perfect: a clean
    text may quote an insult."""
    table = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    return table.withColumn("lead", F.col("toxic") / sizes[1] - CLEARLY * F.col("clean") / sizes[0])


def word_examples(words: DataFrame, table: DataFrame, most_words: int) -> list[tuple[bytes, float, float]]:
    """Words to learn from, with their labels (1 toxic, -1 clean) and weights.

    The witness of a toxic text is its word with the largest lead; it weighs as many texts as it
    speaks for. Words without a lead weigh as many clean texts as hold them; the most frequent
    ones come first, ``misjudged`` adds others.
    """
    clean = table.filter("clean > 0 and lead <= 0").orderBy(F.desc("clean"), "word").limit(most_words)
    marked = words.filter("label = 1").join(table.filter("lead > 0"), "word")
    witness = marked.groupBy("id").agg(F.max(F.struct("lead", "word")).alias("w")).groupBy("w.word").count()
    return [(bytes(r["word"]), -1.0, float(r["clean"])) for r in clean.collect()] + [(bytes(r["word"]), 1.0, float(r["count"])) for r in witness.orderBy(F.desc("count"), "word").collect()]


def misjudged(table: DataFrame, weights: np.ndarray, bias: float, most_words: int) -> list[tuple[bytes, float, float]]:
    """The most frequent words of clean texts, without a lead, that the machine takes for toxic."""
    shared = table.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(kernel_sums(*pack(batch.column(0).to_pylist()), shared.value) + bias > 0))

    wrong = table.filter("clean > 0 and lead <= 0").select("word", "clean").mapInArrow(run, "word binary, clean long")
    return [(bytes(r["word"]), -1.0, float(r["clean"])) for r in wrong.orderBy(F.desc("clean"), "word").limit(most_words).collect()]


def pack(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(w) for w in words])
    return np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends


def train_words(words: list[bytes], labels: np.ndarray, importance: np.ndarray, landmarks: int) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine on Nyström features of the words; its solution as
    weights of subsequences and a bias."""
    bad, good = np.flatnonzero(labels > 0), np.flatnonzero(labels < 0)
    chosen = np.concatenate((bad[: landmarks // 2], good[:: max(1, len(good) // (landmarks // 2))][: landmarks // 2]))
    packed = pack(words)
    kernel, features = np.zeros((len(words), len(chosen))), []
    for k, row in enumerate(chosen):
        table, word = np.zeros(FEATURES, np.float32), words[row]
        for a, b in GAPS:
            for i in range(len(word) - b):
                feature = (word[i] << 10) | (word[i + a] << 5) | word[i + b]
                table[feature] += DECAY ** (b - 2)
                if not i:
                    table[feature | INITIAL] += DECAY ** (b - 2)
        table /= NORMS[len(word)]
        kernel[:, k] = kernel_sums(*packed, table)
        at = np.flatnonzero(table)
        features.append((at, table[at]))
    values, vectors = np.linalg.eigh(kernel[chosen])
    keep = values > 1e-6 * values.max()
    project = vectors[:, keep] / np.sqrt(values[keep])
    z = np.hstack((kernel @ project, np.ones((len(words), 1))))
    w = np.zeros(z.shape[1])
    ridge = 1e-4 * importance.sum() * np.eye(len(w))
    ridge[-1, -1] *= 1e-3
    for _ in range(30):
        active = labels * (z @ w) < 1
        za = z[active] * importance[active, None]
        new = np.linalg.solve(za.T @ z[active] + ridge, za.T @ labels[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(FEATURES, np.float32)
    for alpha, (at, value) in zip(project @ w[:-1], features):
        weights[at] += alpha * value
    return weights, float(w[-1])


def fit(labelled: DataFrame, most_each: int = 3000, most_words: int = 20000, rounds: int = 4, landmarks: int = 256, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``most_each`` toxic and as many clean texts (sentences or longer).

    Labels hold for whole texts; ``word_examples`` tells which words bear them. The first machine
    learns from the ``most_words`` most frequent clean words. All others are then judged by it, and
    those it gets wrong are learned as well, in at most ``rounds`` rounds.
    Without toxic or clean texts every score is 0.
    """
    known = labelled.filter(F.col(label_col).isNotNull())
    ids = known.select(F.col(id_col).alias("_chosen"), F.col(label_col).alias("_label"))
    chosen = bounded_sample(ids.filter("_label = 1"), "_chosen", most_each).unionByName(bounded_sample(ids.filter("_label = 0"), "_chosen", most_each))
    sample = known.join(F.broadcast(chosen.select("_chosen")), F.col(id_col).eqNullSafe(F.col("_chosen")), "left_semi").dropDuplicates([text_col])
    sizes = {r["_label"]: r["count"] for r in chosen.groupBy("_label").count().collect()}
    nothing = ToxicityModel(np.zeros(FEATURES, np.float32), -1.0, 0.0, 60.0)
    if len(sizes) < 2:
        return nothing
    words = checkpointed(distinct_words(sample, id_col, text_col, label_col), required=True)
    table = checkpointed(count_words(words, sizes), required=True)
    examples = word_examples(words, table, most_words)
    if len({label for _, label, _ in examples}) < 2:
        return nothing
    for _ in range(rounds):
        texts, labels, importance = [word for word, _, _ in examples], *(np.array([e[k] for e in examples]) for k in (1, 2))
        importance[labels > 0] *= importance[labels < 0].sum() / 4 / importance[labels > 0].sum()
        weights, bias = train_words(texts, labels, importance, landmarks)
        known = set(texts)
        more = [example for example in misjudged(table, weights, bias, most_words) if example[0] not in known]
        if not more:
            break
        examples += more
    raw = ToxicityModel(weights, bias, 0.0, 1.0)
    seen = sample.select(id_col, text_col, label_col)
    found = map_margins(seen, raw, text_col, label_col).toPandas()
    toxic, clean = np.sort(found.loc[found["label"] == 1, "margin"]), np.sort(found.loc[found["label"] == 0, "margin"])
    cuts = np.unique(np.concatenate((toxic, clean)))
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = np.searchsorted(toxic, cuts) / len(toxic) + 2 * (1 - np.searchsorted(clean, cuts) / len(clean))
    best = cuts[wrong <= wrong.min() + 1e-12]
    return ToxicityModel(weights, bias, float((best[0] + best[-1]) / 2), 6.0)


def map_margins(sample: DataFrame, model: ToxicityModel, text_col: str, label_col: str) -> DataFrame:
    return map_texts(sample, lambda texts: [pa.array(margins(model, texts))], "margin double", label_col, text_col).withColumnRenamed(label_col, "label")


def predict(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher is likelier toxic) of each document from its whole text.

    Null and empty texts and texts without letters score near 0. Repeated rows are each scored;
    an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        m = shared.value
        return [pa.array(1 / (1 + np.exp(-np.clip(m.slope * (margins(m, texts) - m.threshold), -60, 60))))]

    return map_texts(docs, compute, "score double", id_col, text_col)
