"""SimHash near-duplicates: 64-bit fingerprints linked within a Hamming distance.

Links are found with vantage-point trees.  Their tops, fitted on a bounded sample, split the
distinct fingerprints into shards by their distance to vantage points.  A fingerprint also visits
every shard that its search ball may reach by the triangle inequality, so that pairs across shard
boundaries are found exactly.

Unrelated fingerprints differ in about half their bits, so a ball of a few bits over all 64 reaches
much of the tree, and more of it the deeper the tree.  Therefore each tree measures distance over
one part of the bits.  With one part more than the bits that may differ, every pair agrees in some
part, and there the ball has radius zero: a fingerprint has one shard a tree, however many shards
there are.  Only where a part can't tell fingerprints apart does its tree go on over all bits.
Inside a shard the splitting goes on over all bits until groups are small enough to compare
directly.  Shards return a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.sources.workspace import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
TREE_SAMPLE = 65_536  # fingerprints that the top of the tree is fitted on
SHARD_SIZE = 8_192  # fingerprints a shard should hold, and at least 16 of the sample
LEAF_SIZE = 512
CHUNK = 65_536
ALL_BITS = np.uint64(2 ** 64 - 1)


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of all word shingles, repeats included.

    Only A-Z are lower-cased and words end at ASCII white space.  A text with fewer words is one
    shingle; without words the fingerprint is 0.  A bit is set when over half the hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= words_per_shingle:
        return digest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - words_per_shingle + 1].tolist()
    ends = ends[words_per_shingle - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(line[a:b], SEED) for a, b in
                           zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]],
                             np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)],
                                             ["doc_id", "fingerprint"])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _parts(max_bits: int) -> list[np.uint64]:
    """Masks of `max_bits` + 1 parts of the bits; fingerprints within `max_bits` agree in one."""
    count = min(max_bits, 63) + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [np.uint64((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]


def _distance(points: np.ndarray, to: np.uint64, bits: np.uint64 = ALL_BITS) -> np.ndarray:
    return np.bitwise_count((points ^ to) & bits)


def _vantage(points: np.ndarray, reach: int,
             bits: np.uint64 = ALL_BITS) -> tuple[np.uint64, int, int, np.uint64] | None:
    """A split (vantage point, radius, reach, bits): of a few tried, the one that leaves the fewest
    points near the border; None when no radius splits the points."""
    best = None
    for at in np.linspace(0, len(points) - 1, 8).astype(int):
        d = _distance(points, points[at], bits)
        radius = int(np.median(d))
        if radius == d.max():
            radius -= 1
        inner = np.count_nonzero(d <= radius)
        border = np.count_nonzero((d > radius) & (d <= radius + reach))
        cost = max(inner, len(points) - inner) + border
        if 0 < inner < len(points) and (best is None or cost < best[0]):
            best = cost, points[at], radius
    return best and (*best[1:], reach, bits)


def _fit_tree(points: np.ndarray, depth: int, reach: int, part: np.uint64):
    """The top of a tree over `part` as nested (split, inner, outer); leaves are None.  Points that
    are equal in `part` are split over all bits, with the whole reach."""
    if depth == 0 or len(points) < 2:
        return None
    split = _vantage(points, 0, part) or _vantage(points, reach)
    if split is None:
        return None
    inner = _distance(points, split[0], split[3]) <= split[1]
    return (split, _fit_tree(points[inner], depth - 1, reach, part),
            _fit_tree(points[~inner], depth - 1, reach, part))


def _split(home: np.ndarray, guests: np.ndarray, vantage: np.uint64, radius: int, reach: int,
           bits: np.uint64):
    """(home, guests) of the inner and of the outer side.  Outer points near the border visit the
    inner side, which finds every pair across it once."""
    d, g = _distance(home, vantage, bits), _distance(guests, vantage, bits)
    inner = d <= radius
    visitors = home[~inner & (d <= radius + reach)]
    return ((home[inner], np.concatenate([guests[g <= radius + reach], visitors])),
            (home[~inner], guests[g > radius - reach]))


def _route(tree, home, guests, name: int = 1):
    """Yield (shard, home, guests) for the leaves under `tree`."""
    if len(home) + len(guests) == 0:
        return
    if tree is None:
        yield name, home, guests
        return
    split, inner, outer = tree
    sides = _split(home, guests, *split)
    yield from _route(inner, *sides[0], 2 * name)
    yield from _route(outer, *sides[1], 2 * name + 1)


class _Forest:
    """Disjoint sets over the sorted fingerprints of one shard."""

    def __init__(self, points: np.ndarray):
        self.points, self.parent = points, np.arange(len(points))

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent

    def _join(self, a: int, b: int) -> None:
        parent = self.parent
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        parent[max(a, b)] = min(a, b)

    def compare(self, rows: np.ndarray, others: np.ndarray, reach: int) -> None:
        """Join every pair of a row and another point within `reach`."""
        at_rows, at_others = (np.searchsorted(self.points, x) for x in (rows, others))
        for lo in range(0, len(rows), 256):
            block, at = rows[lo:lo + 256], at_rows[lo:lo + 256]
            near = np.bitwise_count(block[:, None] ^ others[None, :]) <= reach
            i, j = np.nonzero(near) if np.count_nonzero(near) < 100_000 else (None, None)
            while True:
                roots = self.roots()
                if i is None:
                    open_pairs = near & (roots[at][:, None] != roots[at_others][None, :])
                    columns, lines = open_pairs.argmax(axis=1), open_pairs.argmax(axis=0)
                    pairs = [(a, columns[a]) for a in np.flatnonzero(open_pairs.any(axis=1))]
                    pairs += [(lines[b], b) for b in np.flatnonzero(open_pairs.any(axis=0))]
                else:
                    apart = roots[at[i]] != roots[at_others[j]]
                    pairs = list(zip(i[apart], j[apart]))
                if not pairs:
                    break
                for a, b in pairs:
                    self._join(at[a], at_others[b])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        roots = self.roots()
        own = roots != np.arange(len(roots))
        return self.points[own], self.points[roots[own]]


def _search(forest: _Forest, home: np.ndarray, guests: np.ndarray, reach: int) -> None:
    """Join all pairs within `home`, and between `home` and `guests`."""
    todo = [(home, guests)]
    while todo:
        home, guests = todo.pop()
        if len(home) == 0 or len(home) + len(guests) < 2:
            continue
        split = _vantage(home, reach) if len(home) > LEAF_SIZE else None
        if split:
            sides = _split(home, guests, *split)
            if sum(len(a) * (len(a) + len(b)) for a, b in sides) < 0.9 * len(home) * (
                    len(home) + len(guests)):
                todo += sides
                continue
        forest.compare(home, np.concatenate([home, guests]), reach)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within `max_bits`, through chains.

    `prints` has one column `fingerprint` of distinct values.  The number of links is below the
    number of fingerprints times the shards each of them visits; a dense group costs no more rows
    than a sparse one.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).toPandas()
    depth = int(np.ceil(np.log2(max(1, min(total / SHARD_SIZE, TREE_SAMPLE / 16)))))
    points = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    # One shard holds every pair already; it needs no second tree.
    trees = [_fit_tree(points, depth, max_bits, part) for part in _parts(max_bits)] if depth else [None]

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            empty = own[:0]
            for one in (own[i:i + 8192] for i in range(0, len(own), 8192)):
                for number, tree in enumerate(trees):
                    for shard, home, guests in _route(tree, one, empty):
                        yield pd.DataFrame({"shard": shard * len(trees) + number,
                                            "home": np.arange(len(home) + len(guests)) < len(home),
                                            "fingerprint":
                                            np.concatenate([home, guests]).view(np.int64)})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        points, home = frame["fingerprint"].to_numpy(np.int64).view(np.uint64), frame["home"]
        forest = _Forest(np.unique(points))
        _search(forest, points[home.to_numpy()], points[~home.to_numpy()], max_bits)
        a, b = forest.links()
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.mapInPandas(route, "shard long, home boolean, fingerprint long")
    routed = routed.repartition(len(trees) << depth, "shard")  # small rows, long work: one task a shard
    return routed.groupBy("shard").applyInPandas(search, "a long, b long")


def cluster(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
            max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs` (doc_id, text).

    `fingerprint` is 16 lower-case hex digits; `component_id` is the smallest doc_id reachable
    through fingerprints that differ in at most `max_bits` bits.  Texts without words, null ones
    included, share fingerprint zero and link like any other.  Rows that repeat come back each
    time; an empty table gives an empty result; a row without doc_id names no component.
    """
    prints = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
                           "distinct_fingerprints")
    joined = connected_components(links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = materialize(grouped.join(least, "component").select("fingerprint", "component_id"),
                        "fingerprint_components")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_representatives(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each component the smallest doc_id stays.

    Rows that share a doc_id are one document and stay or go together; rows without doc_id stay.
    """
    dropped = materialize(cluster(docs, words_per_shingle, max_bits)
                          .where("doc_id <> component_id").select(F.col("doc_id").alias("dropped"))
                          .distinct(), "near_duplicates")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return cluster(spark.read.parquet(f"{data_dir}/documents.parquet"))
