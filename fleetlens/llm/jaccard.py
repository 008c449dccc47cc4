"""Exact similarity join of documents by the Jaccard index of their word shingles.

Every set of shingles is indexed under its first ones in one global order, so many that two similar
sets must share one.  Two relations between sets save most of the comparing:

* In an index list, similar sets have nearly as many shingles left from the shared one on.  Lists fall
  into blocks wherever that number jumps; sets are only compared within a block, and most blocks are
  skipped because they hold one set.
* The blocks of one leader, a set close to the others, are joined in one group.  What the leader shares
  with every set of the group is counted once.  The answers of any other set follow from those by
  looking up only the shingles in which it differs from the leader, and sets that are linked through
  the leader already need no answers of their own.

The order puts the most frequent shingles last.  Passages that many documents repeat then hardly
occur in the index, and it only lists sets together that have something particular in common.  Which
shingles count as frequent changes the speed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.sources.workspace import materialize

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT = 10  # sets that hold a shingle which may be put last
MOST_FREQUENT = 1 << 21  # shingles put last, at most; 8 bytes each are broadcast
COUNTED = 1 << 62  # shingles below this are counted: the indexed ones are nearly always among them
BROADCAST_ROWS = 1 << 20  # places of documents in groups that are broadcast; more are shuffled
GROUP_SETS = 4096  # larger groups are compared in parts of this size
FACTOR, SEED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingles(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text in UTF-8 as sorted 64-bit hashes.

    Only A-Z are lower-cased and words end at ASCII white space.  A text with fewer words is one
    shingle; a null text, or one without words, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(words_per_shingle, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        mixed = mixed * FACTOR + hashed[at:len(words) - size + 1 + at]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * SEED
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _name(found: np.ndarray) -> int:
    """The ID of a set, equal for equal sets: a 64-bit digest."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64))


def _flat(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """One batch of 64-bit integers from columns that come in pieces."""
    empty = np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([p.view(np.int64) for p in pieces] or [empty])) for pieces in columns], names)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))


def _members(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, id, size): the set of every document; equal sets have one id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words_per_shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(_name, sets)), pa.int64()),
                 pa.array(list(map(len, sets)), pa.int64())], ["doc_id", "id", "size"])
    return _texts(docs).mapInArrow(run, "doc_id long, id long, size long")


def _frequent(docs: DataFrame, words_per_shingle: int) -> np.ndarray:
    """The most frequent shingles, the most frequent last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words_per_shingle) for t in batch["text"]]
            low = [s[:np.searchsorted(s, np.uint64(COUNTED))] for s in sets]
            yield _flat([low], ["shingle"])

    counts = materialize(_texts(docs).mapInArrow(run, "shingle long").groupBy("shingle")
                         .agg(F.count("*").alias("n")).where(F.col("n") >= FREQUENT)
                         .withColumn("level", F.floor(8 * F.log2("n"))), "frequent_shingles")
    levels = sorted(counts.groupBy("level").count().collect(), reverse=True)
    room, least = MOST_FREQUENT, float("inf")
    for level, count in levels:
        room -= count
        if room < 0:
            break
        least = level
    found = counts.where(F.col("level") >= F.lit(least)).select("shingle", "n").toPandas()
    return found.sort_values(["n", "shingle"])["shingle"].to_numpy(np.int64).view(np.uint64)


def _index(docs: DataFrame, frequent: np.ndarray, words_per_shingle: int, percent: int) -> DataFrame:
    """(shingle, id, size, rest): the first shingles of every set, in the global order, so many that a
    similar set has one of them too, and among its own first ones.  `rest` counts the shingles of the
    set from this one on.  Copies of a set come once for each batch of documents."""
    ranks = np.argsort(frequent).astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[ranks], ranks))

    def first(found: np.ndarray) -> np.ndarray:
        known, rank = shared.value
        if len(known):
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            late = known[at] == found
            found = np.concatenate([found[~late], found[late][np.argsort(rank[at[late]])]])
        return found[:len(found) + 1 + -percent * len(found) // 100]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_name(s): s for t in batch["text"] if len(s := shingles(t.as_py(), words_per_shingle))}
            starts = [first(s) for s in sets.values()]
            yield _flat([starts, [np.full(len(a), name) for a, name in zip(starts, sets)],
                         [np.full(len(a), len(s)) for a, s in zip(starts, sets.values())],
                         [np.arange(len(s), len(s) - len(a), -1) for a, s in zip(starts, sets.values())]],
                        ["shingle", "id", "size", "rest"])
    return _texts(docs).mapInArrow(run, "shingle long, id long, size long, rest long")


def _blocks(index: DataFrame, percent: int) -> DataFrame:
    """(id, leader) for every set that shares a block of an index list with another one.

    Two similar sets differ in `rest` by less than the threshold at the first shingle they share, so a
    wider gap in a list ends a block.  The leader has the fewest shingles before the shared one.  Those
    are rarer ones, so among variants of a text it is the one with the least wording of its own.
    """
    order = W.partitionBy("shingle").orderBy("rest", "id")
    wide = F.lag("rest").over(order) * 100 < F.col("rest") * percent
    repeated = F.lag("id").over(order) == F.col("id")
    rows = (index.withColumn("starts", F.coalesce(wide, F.lit(True))).withColumn("repeated", repeated)
            .withColumn("alone", F.col("starts") & F.coalesce(F.lead("starts").over(order), F.lit(True)))
            .withColumn("block", F.sum(F.col("starts").cast("long")).over(order))
            .where("not alone and not coalesce(repeated, false)"))
    block = W.partitionBy("shingle", "block")
    first = F.first(F.struct("id", "size", "rest")).over(block.orderBy(F.col("size") - F.col("rest"), "id"))
    # A block of two sets is one pair, which their sizes may rule out.
    pair = (F.least("rest", "first.rest") * (100 + percent)
            >= (F.col("size") + F.col("first.size")) * percent)
    rows = (rows.withColumn("first", first).withColumn("sets", F.count("*").over(block))
            .where((F.col("id") != F.col("first.id")) & ((F.col("sets") > 2) | pair))
            .select("id", F.col("first.id").alias("leader")).distinct())
    return rows.unionByName(rows.select(F.col("leader").alias("id"), "leader").distinct())


def _compare(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all similar sets of a group, through chains: (id, another id)."""
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, word, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lead = int(np.argmax(np.bincount(owner, held[word]) / sizes))  # its wording is the most common
    ends = np.cumsum(sizes)
    in_lead = np.zeros(len(held), bool)
    in_lead[word[ends[lead] - sizes[lead]:ends[lead]]] = True
    lead_answers = np.bincount(owner, in_lead[word], len(sets)).astype(np.int64)

    def similar(answers: np.ndarray, to: int) -> np.ndarray:
        return answers * (100 + percent) >= (sizes + sizes[to]) * percent

    group = np.arange(len(sets))
    group[similar(lead_answers, lead)] = lead
    others = np.flatnonzero(group != lead).tolist() if len(sets) > 2 else []
    if others:
        holders, starts = owner[np.argsort(word, kind="stable")], np.cumsum(held) - held

    def holding(words: np.ndarray) -> np.ndarray:
        """How many of `words` each set holds."""
        counts = held[words]
        at = np.repeat(starts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(holders[at], minlength=len(sets))

    for one in others:
        own = np.zeros(len(held), bool)
        own[word[ends[one] - sizes[one]:ends[one]]] = True
        answers = (lead_answers + holding(np.flatnonzero(own & ~in_lead))
                   - holding(np.flatnonzero(in_lead & ~own)))
        joined = np.unique(group[similar(answers, one)])
        group[np.isin(group, joined)] = joined[0]
    apart = ids != ids[group]
    return ids[apart], ids[group][apart]


def _links(places: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """(a, b) links within all groups, from `places` (doc_id, id, leader)."""
    crowd = places.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    both = F.array_sort(F.array(part, F.col("other")))
    places = (places.join(crowd, "leader")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("doc_id", "id", "leader", both[0].alias("part"), both[1].alias("other")))
    places = materialize(places, "set_groups")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    key = ["leader", "part", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            *(batch[name].to_pylist() for name in (*key, "id")), batch["text"]))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            sets = {}
            for *_, wanted, text in group:
                found = shingles(text.as_py(), words_per_shingle)
                if _name(found) == wanted:  # another row may share the doc_id
                    sets[wanted] = found
            if len(sets) > 1:
                a, b = _compare(np.array(list(sets)), list(sets.values()), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (_texts(docs).join(places, "doc_id").select(*key, "id", "text").repartition(*key)
            .sortWithinPartitions(*key).mapInArrow(run, "a long, b long"))


def cluster(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs` (doc_id, text).

    Two documents are linked when the shingles they share are at least `percent` of those that either
    has; `component_id` is the smallest doc_id that links reach.  Shingles are distinct runs of
    `words_per_shingle` words; a text with fewer words is one shingle.  A text without words, null ones
    included, has no shingles and is linked with nothing.  Rows that repeat come back each time, and
    rows without doc_id have no component; an empty table gives an empty result.

    Shingles and sets are told apart by 64-bit hashes.
    """
    members = materialize(_members(docs, words_per_shingle), "shingle_sets")
    held = docs.where("doc_id is not null")
    sets = members.where("doc_id is not null and size > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    sets = materialize(sets, "distinct_sets")
    index = _index(held, _frequent(held, words_per_shingle), words_per_shingle, percent)
    places = materialize(_blocks(index, percent), "index_blocks").join(sets, "id")
    links = connected_components(_links(places, held, words_per_shingle, percent))
    named = materialize(sets.join(links, F.col("id") == F.col("node"), "left").select(
        "id", "doc_id", F.coalesce("component", "id").alias("component")), "set_components")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = materialize(named.join(least, "component").select("id", "component_id"), "named_sets")
    reached = F.when(F.col("size") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return members.join(named, "id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), reached.alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by nearly the same wording."""
    return cluster(spark.read.parquet(f"{data_dir}/documents.parquet"))
