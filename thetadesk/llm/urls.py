"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the keys of the corpus that the first
takes for listed but are not, the third the listed keys that the second holds by mistake, and so
on until none is left. A key's level tells exactly whether it is listed, for every key the
corpus can ask for, so pages are judged in one pass without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray
    hashes: int

    def places(self, key: str) -> list[int]:
        return places(key, len(self.bits), self.hashes)

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p] for p in self.places(key))


def places(key: str, size: int, hashes: int) -> list[int]:
    digest = blake2b(f"{size}:{key}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    first, second = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big") | 1
    return [(first + k * second) % size for k in range(hashes)]


def listed(cascade: list[BloomFilter], key: str) -> bool:
    """Whether a key of the universe is listed: the first filter without it decides."""
    for level, bloom in enumerate(cascade):
        if key not in bloom:
            return level % 2 == 1
    return len(cascade) % 2 == 1


def build_filter(keys: DataFrame, size: int, hashes: int) -> BloomFilter:
    """A filter of the column ``key``; executors hash the keys, only distinct bit places come back."""

    def run(batches):
        for batch in batches:
            found = {p for key in batch.column(0).to_pylist() for p in places(key, size, hashes)}
            yield pa.RecordBatch.from_pydict({"place": pa.array(sorted(found), pa.int64())})

    bits = np.zeros(size, bool)
    bits[[r["place"] for r in keys.mapInArrow(run, "place long").distinct().toLocalIterator()]] = True
    return BloomFilter(bits, hashes)


def build_cascade(keys: DataFrame, universe: DataFrame, most_keys: int = 10_000_000, bits_per_key: int = 10, hashes: int = 5) -> list[BloomFilter] | None:
    """Filters that together tell exactly which keys of ``universe`` are in ``keys``.

    Both have one column ``key``. Filters reach every executor, so there is no cascade (None) if
    one of them had to hold more than ``most_keys``.
    """
    inside = keys.filter("key is not null").distinct()
    outside = universe.filter("key is not null").distinct().join(inside, "key", "left_anti")
    cascade: list[BloomFilter] = []
    while (n := inside.count()) > 0:
        if n > most_keys:
            return None
        bloom = build_filter(inside, max(64, n * bits_per_key) + len(cascade), hashes)
        cascade.append(bloom)
        inside, outside = passing(outside, bloom), inside
    return cascade


def passing(keys: DataFrame, bloom: BloomFilter) -> DataFrame:
    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([key in bloom for key in batch.column(0).to_pylist()], pa.bool_()))

    return keys.select("key").mapInArrow(run, "key string")


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit a page, longest first: each domain that the host lies in,
    followed by the path's beginnings of the given lengths."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(lengths, reverse=True)]), lambda x: x.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    return F.array_sort(keys, lambda a, b: F.when(F.length(a) == F.length(b), F.when(a < b, -1).when(a > b, 1).otherwise(0)).otherwise(F.length(b) - F.length(a)))


def join_rules(asked: DataFrame, known: DataFrame, default: str, id_col: str) -> DataFrame:
    """The verdicts of ``judge`` by joins, for lists and corpora of any size. Each address is
    looked up once, however many pages have it."""
    keys = asked.dropDuplicates(["host", "path"]).select("host", "path", F.posexplode("keys").alias("place", "key"))
    found = keys.join(known, "key").groupBy("host", "path").agg(F.min_by(F.struct("key", "block"), "place").alias("found"))
    verdict = F.when(F.col("found.block"), "block").when(~F.col("found.block"), "allow").otherwise(default)
    return asked.join(found, ["host", "path"], "left").select(id_col, "host", "path", F.col("found.key").alias("rule"), verdict.alias("verdict"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url", most_keys: int = 10_000_000) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each page.

    ``rules`` has the columns ``key`` (domain and start of the path, like ``org/news``) and
    ``verdict``. A rule fits its domain and all below it; of fitting rules the longest wins, of
    equally long ones the first by name, and of two verdicts on one key ``block``. Pages that no
    rule fits are not listed and get ``default``. Null and relative URLs have no host, so no
    rule fits them. Repeated rows are each judged. If a filter had to hold more than ``most_keys``
    keys, pages and rules are joined instead.
    """
    known = rules.filter("key is not null").groupBy("key").agg(F.max(F.col("verdict") == "block").alias("block"))
    lengths = [r["n"] for r in known.select(F.length(F.regexp_extract("key", r"(?s)^[^/]*(.*)", 1)).alias("n")).distinct().collect()]
    host, path = address(F.col(url_col))
    asked = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    asked = asked.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"))
    universe = asked.select(F.explode("keys").alias("key"))
    allow, block = (build_cascade(known.filter(F.col("block") == flag).select("key"), universe, most_keys) for flag in (False, True))
    if allow is None or block is None:
        return join_rules(asked, known, default, id_col)

    def run(batches):
        for batch in batches:
            rule, verdict = [], []
            for keys in batch.column(3).to_pylist():
                key, said = next(((k, name) for k in keys for name, cascade in (("block", block), ("allow", allow)) if listed(cascade, k)), (None, default))
                rule.append(key)
                verdict.append(said)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=[id_col, "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return asked.mapInArrow(run, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
