"""Jaccard join of the documents' word sequences over prefix trees.

Every document is the set of its five-word sequences, put in one global order (by hash).
Documents with a common band of min-hashes meet in a block if their sketches look alike as well, so
common passages alone bring no documents together. A block stores its sets in a prefix tree and
walks it once per set: sets with a common beginning share the overlap counted so far, and a
subtree is left as soon as what remains of its sets can't reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetadesk.llm.batches import give_back_memory, map_texts
from thetadesk.llm.components import connected_components
from thetadesk.llm.marking import name_rows, part_by_ids, without_ids
from thetadesk.llm.textbytes import NOT_SPACE, mix, shingles, slices
from thetadesk.sources.sinks import checkpointed

SIZE = 5
#: Documents link if 100 times their common sequences reach this many times all their sequences.
PERCENT = 75
#: Two sets meet if all min-hashes of one band agree. Of two sets that agree in 75 % this misses
#: (1 - 0.75 ** WIDTH) ** BANDS, three in 100 million, whatever else the corpus holds.
BANDS, WIDTH = 64, 5
#: Odd factors that each put all sequences in another order.
FACTORS = (mix(np.arange(1, BANDS * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
MULTIPLIER = np.uint64(0x9FB21C651E98DF25)
#: Sequences of one tree node.
STEP = 32
#: Sets that meet agree in so many of the min-hashes. Of two sets that agree in 75 % this misses
#: fewer than one in 100 million; two that agree in half of their sequences seldom reach it.
ALIKE = BANDS * WIDTH * 6 // 10
#: Sets that one task compares with each other, and the sequences that they may have in all.
BLOCK, SEQUENCES = 8192, 4_000_000
#: Sketches that one task holds.
SKETCHES = 16_384


def sorted_sets(texts: pa.Array):
    """The set of each text as a sorted array of hashes."""
    for piece in slices(texts):
        hashes, at, _ = shingles(piece, NOT_SPACE, SIZE)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(hashes[a:b])


def set_name(values: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(np.bitwise_xor.reduce(mix(values * MULTIPLIER + np.uint64(len(values)))).view(np.int64)) if len(values) else 0


class PrefixTree:
    """Sets in lexical order; a node of level d is a run of sets that agree in their first
    ``STEP * (d + 1)`` values, kept once. A set's last node is its own."""

    def __init__(self, sets: list[np.ndarray]):
        names, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.names = len(names)
        ends = np.cumsum([len(s) for s in sets])
        # Places in the order of all values take half the room of the values.
        sets = np.split(places.astype(np.uint32), ends[:-1])
        del names, places
        self.order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        sets = [sets[k] for k in self.order]
        self.lengths = np.array([len(s) for s in sets])
        self.at = np.concatenate(([0], np.cumsum(self.lengths)))
        self.flat = np.concatenate(sets)
        common = np.zeros(len(sets), np.int64)
        for k in range(1, len(sets)):
            n = min(self.lengths[k - 1], self.lengths[k])
            differs = np.flatnonzero(sets[k - 1][:n] != sets[k][:n])
            common[k] = differs[0] if len(differs) else n
        self.levels = []
        inside = np.arange(len(sets))
        for depth in range(0, self.lengths.max(), STEP):
            inside = inside[self.lengths[inside] > depth]
            new = np.ones(len(inside), bool)
            ended = self.lengths[inside[:-1]] <= depth + STEP
            new[1:] = (np.diff(inside) > 1) | (common[inside[1:]] < depth + STEP) | ended
            first = inside[new]
            last = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1] + 1
            shortest, longest = (f.reduceat(self.lengths[inside], np.flatnonzero(new)) for f in (np.minimum, np.maximum))
            self.levels.append((first, last, shortest, longest))

    def links(self, k: int, active: np.ndarray) -> np.ndarray:
        """The active sets that link with set ``k``."""
        member = np.zeros(self.names, bool)
        member[self.flat[self.at[k] : self.at[k + 1]]] = True
        size, found = self.lengths[k], []
        left = np.concatenate(([0], np.cumsum(active)))
        above, overlap = np.array([0]), np.array([0])
        for level, (first, last, shortest, longest) in enumerate(self.levels):
            parent = np.searchsorted(above, first, side="right") - 1
            known = parent >= 0
            if level:
                known &= first < self.until[np.maximum(parent, 0)]
            node = np.flatnonzero(known & (left[last] > left[first]))
            if not len(node):
                break
            parent, first, last, shortest, longest = parent[node], first[node], last[node], shortest[node], longest[node]
            start = self.at[first] + level * STEP
            width = np.minimum(STEP, self.lengths[first] - level * STEP)
            begin = np.cumsum(width) - width
            hits = member[self.flat[np.arange(width.sum()) + np.repeat(start - begin, width)]]
            shared = overlap[parent] + np.add.reduceat(hits, begin, dtype=np.int64)
            done = self.lengths[first] <= (level + 1) * STEP
            good = done & active[first] & (100 * shared >= PERCENT * (size + self.lengths[first] - shared))
            found.append(first[good])
            most = shared + np.minimum(np.maximum(longest - (level + 1) * STEP, 0), size - shared)
            on = ~done & (100 * most >= PERCENT * (size + shortest - most))
            above, overlap, self.until = first[on], shared[on], last[on]
            if not len(above):
                break
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which any chain of links connects. A set that is reached leaves
    the search, so copies of one text are not compared pair by pair."""
    tree, out = PrefixTree(sets), []
    active = np.ones(len(sets), bool)
    for seed in range(len(sets)):
        queue = [seed] if active[seed] else []
        active[seed] = False
        while queue and active.any():
            k = queue.pop()
            for j in tree.links(k, active).tolist():
                active[j] = False
                queue.append(j)
                out.append((tree.order[k], tree.order[j]))
    return out


def band_keys(values: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The bands of a set, each as one 64-bit key, and its sketch: one byte of each min-hash."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(short), 2048):
        np.minimum(least, (short[begin : begin + 2048] * FACTORS).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, WIDTH).T:
        keys = mix(keys * MULTIPLIER + column)
    return keys.view(np.int64), least.astype(np.uint8).tobytes()


def describe(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Size, name, band keys and sketch of each document's set; an empty set has no keys."""

    def compute(texts):
        found = [(len(s), set_name(s), *(band_keys(s) if len(s) else ([], b""))) for s in sorted_sets(texts)]
        return [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()))]

    return map_texts(docs, compute, "n_shingles long, set long, bands array<long>, sketch binary", id_col, text_col)


def deal(rows: DataFrame, name: str, parts: str) -> DataFrame:
    """``rows`` with a ``task``. Groups of up to two parts are one task; of more parts, every two are
    one, so that every two rows of a group still meet. ``name`` says which part a row belongs to."""
    part = F.pmod(F.xxhash64(name), F.col(parts)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col(parts) - 1), lambda k: k != part)
    tasks = F.when(F.col(parts) <= 2, F.array(F.lit(0))).otherwise(F.transform(others, lambda k: F.least(k, part) * F.col(parts) + F.greatest(k, part)))
    return rows.withColumn("task", F.explode(tasks))


def connect_alike(sketches: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all rows which any chain of sufficiently equal sketches connects."""
    left, out = np.arange(len(sketches)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            k = queue.pop()
            alike = np.count_nonzero(sketches[left] == sketches[k], axis=1) >= ALIKE
            reached, left = left[alike], left[~alike]
            queue.extend(reached)
            out.extend((k, j) for j in reached)
    return out


def meet(table: pa.Table) -> pa.Table:
    """Pairs of sets that meet in the bands of ``table``."""
    table = table.sort_by([("band", "ascending"), ("task", "ascending"), ("set", "ascending")])
    band, task, names = (table.column(c).to_numpy() for c in ("band", "task", "set"))
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(names), BANDS * WIDTH)
    first = np.flatnonzero(np.concatenate(([True], (band[1:] != band[:-1]) | (task[1:] != task[:-1]))))
    last = np.append(first[1:], len(names))
    two = first[last - first == 2]
    two = two[np.count_nonzero(sketches[two] == sketches[two + 1], axis=1) >= ALIKE]
    pairs = [np.stack((two, two + 1), axis=1)]
    for begin, end in zip(first[last - first > 2], last[last - first > 2]):
        pairs.append(np.array(connect_alike(sketches[begin:end]), np.int64).reshape(-1, 2) + begin)
    pairs = np.concatenate(pairs)
    return pa.table({"a": pa.array(names[pairs[:, 0]], pa.int64()), "b": pa.array(names[pairs[:, 1]], pa.int64())})


def meeting_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all sets with a common band and similar sketches.

    Near copies have many bands in common, and those with the same sets are compared once. Each band
    moves once, to be counted; after that only those which several sets have.
    """
    rows = sets.select(F.explode("bands").alias("band"), "set")
    bands = rows.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("sets")).filter("n > 1")
    bands = checkpointed(bands.groupBy("n", "sets").agg(F.min("band").alias("band")), required=True)
    slots = (bands.agg(F.sum("n")).first()[0] or 0) // (SKETCHES // 2) + 1
    parts = F.ceil(F.col("n") / (SKETCHES // 4)).cast("int").alias("parts")
    rows, _ = part_by_ids(rows, bands.select("band"), "band")
    members = deal(rows.join(bands.select("band", parts), "band"), "set", "parts").select("band", "task", "set")
    members = checkpointed(members, required=True)
    sketches, _ = part_by_ids(sets.select("set", "sketch"), members.select("set"), "set")
    slot = F.pmod(F.xxhash64("band", "task"), F.lit(slots)).alias("slot")
    return members.join(sketches, "set").groupBy(slot).applyInArrow(meet, "a long, b long").distinct()


def distinct_sets(seen: DataFrame, id_col: str) -> DataFrame:
    """One row per set of ``seen``, with its smallest id as ``least``. Bands and sketches are wide, so
    only those of sets that several documents have are moved."""
    copied = checkpointed(seen.groupBy("set").count().filter("count > 1").select("set"), required=True)
    several, single = part_by_ids(seen.withColumnRenamed(id_col, "least"), copied, "set")
    once = several.groupBy("set").agg(F.min("least").alias("least"), *[F.any_value(c).alias(c) for c in ("n_shingles", "bands", "sketch")])
    return once.unionByName(single)


def join_block(table: pa.Table) -> pa.Table:
    """Links between the sets of one block, by their names."""
    names = table.column("set").to_numpy()
    names, first = np.unique(names, return_index=True)
    values = table.column("values").combine_chunks().take(pa.array(first))
    sets = [np.asarray(v.values, np.int64).view(np.uint64) for v in values]
    links = spanning_links(sets)
    del table, values, sets
    give_back_memory()
    return pa.table({"a": pa.array(names[[a for a, _ in links]], pa.int64()), "b": pa.array(names[[b for _, b in links]], pa.int64())})


def find_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` (the smallest id that links reach) of each document.

    Words part at white space, A-Z count as a-z; a text of fewer than five words is one sequence.
    Null texts and texts without words have no sequences and link with nothing. Documents with
    equal sets are taken together before any comparison, and repeated rows with them. Needs
    ``spark.checkpoint.dir``.
    """
    seen = checkpointed(describe(docs, id_col, text_col), required=True)
    sets = checkpointed(distinct_sets(seen.filter("n_shingles > 0"), id_col), required=True)
    blocks = checkpointed(connected_components(meeting_pairs(sets)), required=True)
    links = connected_components(link_sets(docs, sets, blocks, id_col, text_col))
    classes = sets.join(links, F.col("set") == F.col("node"), "left").select("set", "least", F.coalesce("component", "set").alias("component"))
    classes = checkpointed(classes, required=True)
    smallest = checkpointed(classes.groupBy("component").agg(F.min("least").alias("component_id")), required=True)
    named = checkpointed(classes.join(smallest, "component").select("set", "component_id"), required=True)
    empty = seen.filter("n_shingles = 0").select(id_col, "n_shingles", F.col(id_col).alias("component_id"))
    return seen.filter("n_shingles > 0").join(named, "set").select(id_col, "n_shingles", "component_id").unionByName(empty)


def link_sets(docs: DataFrame, sets: DataFrame, blocks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Links between sets of one block. Larger blocks are dealt into parts, and a task compares
    two parts, so that every two sets still meet."""
    members = blocks.join(sets.select("set", "least", "n_shingles"), F.col("node") == F.col("set"))
    members = checkpointed(members.select(F.col("least").alias("_least"), F.col("set").alias("_set"), "component", "n_shingles"), required=True)
    parts = F.greatest(F.ceil(F.count("*") / (BLOCK / 2)), F.ceil(F.sum("n_shingles") / (SEQUENCES / 2))).cast("int")
    sizes = checkpointed(members.groupBy("component").agg(parts.alias("parts")), required=True)
    chosen = checkpointed(members.join(sizes, "component").drop("n_shingles"), required=True)
    texts, _ = part_by_ids(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")), chosen.select("_least"), id_col)
    texts = texts.join(chosen, F.col(id_col).eqNullSafe(F.col("_least")))

    def run(batches):
        for batch in batches:
            found = list(sorted_sets(batch.column(3)))
            right = pa.array([set_name(s) for s in found], pa.int64())
            values = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
            rows = pa.RecordBatch.from_arrays([*batch.columns[:3], values], names=["set", "component", "parts", "values"])
            yield rows.filter(pa.array(right.to_numpy() == batch.column(0).to_numpy()))
        give_back_memory()

    full = texts.select("_set", "component", "parts", "text").mapInArrow(run, "set long, component long, parts int, values array<long>")
    return deal(full, "set", "parts").select("component", "task", "set", "values").groupBy("component", "task").applyInArrow(join_block, "a long, b long")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, of which each class keeps only the one with the smallest
    id, a null id before others. Texts of other classes stay, also if they share an id or have none."""
    named = name_rows(docs, id_col, text_col)
    classes = find_classes(named, "_row", text_col)
    gone = checkpointed(classes.filter("_row != component_id").select("_row").distinct(), required=True)
    return without_ids(named, gone, "_row").drop("_row")
