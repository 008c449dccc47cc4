"""Exact deduplication against a persistent, hash-bucketed digest index.

Texts are equal when they are identical after removing ASCII white space.  Every text becomes a
SHA-256 digest; the index is a table of the digests accepted so far, bucketed and sorted by digest,
so a new delivery meets it in a sort-merge anti-join that neither shuffles nor sorts the index
again.  Index rows carry the delivery that added them, so judging a delivery twice gives the same
answer and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.workspace import materialize, run_folder

SPACES = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, "").cast("binary"), 256)


class DigestIndex:
    """(digest, keep_id, delivery) of every text accepted so far, bucketed and sorted by digest.

    The files at `path` are the index.  A session that doesn't know the catalog table `name` yet
    registers it over them, so an index outlives sessions whose catalog doesn't.  Choose `buckets` so
    that one bucket of the grown index fits a task, and keep the number for the life of the index.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT, delivery STRING) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
                  "LOCATION {path}", path=path)

    @classmethod
    def fresh(cls, spark: SparkSession) -> DigestIndex:
        """An empty index in a new shared folder."""
        return cls(spark, f"digest_index_{uuid.uuid4().hex}", run_folder(spark, "digest_index"))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def before(self, delivery: str) -> DataFrame:
        """What deliveries other than `delivery` added."""
        return self.read().where(F.col("delivery") != delivery)

    def add(self, firsts: DataFrame, delivery: str) -> None:
        """Append the (digest, keep_id) rows no other delivery has, once per delivery."""
        if self.read().where(F.col("delivery") == delivery).isEmpty():
            (firsts.join(self.before(delivery), "digest", "left_anti")
             .select("digest", F.col("keep_id").cast("long"), F.lit(delivery).alias("delivery"))
             .write.format("parquet").mode("append")
             .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def _order(doc_id: Column, text: Column) -> Column:
    """Sorts the row that stays first: most code points, then smallest doc_id, nulls last."""
    return F.struct(-F.char_length(F.coalesce(text, F.lit(""))), doc_id.isNull(), doc_id)


def judge(docs: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """Decide for every row of `docs` (doc_id, text) whether its text stays, and index new texts.

    Returns doc_id, keep_id, group_size, kept, text_sha256, one row per input row.  Of equal texts
    in one delivery the row with the most code points stays, then the smallest doc_id; a text that
    an earlier delivery brought is not kept, and keep_id names the row kept then.  `group_size`
    counts the delivery's rows with that text.  Empty and null texts form one group; an empty table
    gives an empty result; a row without doc_id loses ties.  Whole rows that repeat count each
    time, and every copy of the row that stays is reported as kept.
    """
    digests = materialize(docs.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        _order(F.col("doc_id"), F.col("text")).alias("order")), "text_digests")
    groups = digests.groupBy("digest").agg(F.min("order")["doc_id"].alias("keep_id"),
                                           F.count("*").alias("group_size"))
    groups = materialize(groups, "text_groups")
    index.add(groups, delivery)
    known = materialize(groups.drop("keep_id").join(index.read(), "digest"), "text_groups")
    return digests.join(known, "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("delivery") == delivery) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .alias("kept"), F.col("digest").alias("text_sha256"))


def keep_new(docs: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """The rows of `docs` whose text is new, one per text, with all their columns.

    Chooses rows as `judge` does, but whole rows that repeat come back once.
    """
    firsts = docs.select(text_digest(F.col("text")).alias("digest"), F.struct("*").alias("row"),
                         _order(F.col("doc_id"), F.col("text")).alias("order"))
    firsts = firsts.groupBy("digest").agg(F.min_by("row", "order").alias("row"))
    index.add(docs.groupBy(text_digest(F.col("text")).alias("digest")).agg(
        F.min(_order(F.col("doc_id"), F.col("text")))["doc_id"].alias("keep_id")), delivery)
    return firsts.join(index.before(delivery), "digest", "left_anti").select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat a text, judged as the first delivery of a new index."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge(docs, DigestIndex.fresh(spark), "documents")
