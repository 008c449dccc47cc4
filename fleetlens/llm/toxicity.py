"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs that skip one word of a text, hashed to a
fixed number of slots.  FTRL-proximal keeps one learning rate per slot, and its L1 term leaves all
but a few weights at exactly zero, so the model that goes to the executors is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
TRAINING_DOCUMENTS = 8_192  # labelled documents the model is fitted on, chosen by hash
PASSES = 2
MIN_DOCUMENTS = 4  # training documents a slot must appear in
CALIBRATION_SHARE = 8  # every eighth training document sets the intercept instead
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
EDGES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CACHE_WORDS = 50_000


class _WordHashes(dict):
    """32-bit hashes of lower-cased words without punctuation around them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word.strip(EDGES) or word)
        return value


_HASHES = _WordHashes()


def features(text: str | None) -> np.ndarray:
    """Slots of all words, pairs and skip-pairs of a text in reading order, repeats included."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    one = np.fromiter(map(_HASHES.__getitem__, words), np.uint32, len(words))
    pair = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    skip = one[:-2] * np.uint32(0x85EBCA77) + one[2:] * np.uint32(3)
    return np.concatenate([one, pair, skip]) >> np.uint32(32 - SLOT_BITS)


def _border(sums: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the fewest errors; 0 with one class only."""
    if len(set(labels.tolist())) < 2:
        return 0.0
    order = np.argsort(sums, kind="stable")
    sums, labels = sums[order], labels[order]
    errors = np.cumsum(labels)[:-1] + (labels == 0)[::-1].cumsum()[::-1][1:]
    gaps = np.where(errors == errors.min(), np.diff(sums), -1.0)
    at = int(gaps.argmax())
    return float(sums[at] + sums[at + 1]) / 2


def fit(slots: list[np.ndarray], labels: list[int]) -> pd.DataFrame:
    """Nonzero weights (slot, weight) after PASSES over the texts in order; slot -1 is the bias.

    `slots` holds the distinct slots of each text.

    Toxic texts are rare, which pulls the bias down; the texts set aside for calibration then move
    it to where the two classes part best.
    """
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == SLOTS, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    seen = np.zeros(SLOTS, np.int32)
    for at in slots:
        seen[at] += 1
    rows = [np.append(at[seen[at] >= MIN_DOCUMENTS], np.int32(SLOTS)) for at in slots]
    examples = list(zip(rows, labels))
    aside = examples[::CALIBRATION_SHARE]
    for _ in range(PASSES):
        for at, label in (x for i, x in enumerate(examples) if i % CALIBRATION_SHARE):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            step = np.sqrt(n[at] + error * error) - np.sqrt(n[at])
            z[at] += error - step / ALPHA * w
            n[at] += error * error
    every = weights(np.arange(SLOTS + 1))
    every[SLOTS] -= _border(np.array([every[at].sum() for at, _ in aside]),
                            np.array([label for _, label in aside]))
    found = np.flatnonzero(every)
    return pd.DataFrame({"slot": np.where(found == SLOTS, -1, found), "weight": every[found]})


def train(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Fit the model on `size` of the labelled documents at most.

    `docs` has doc_id and text; `labels` has doc_id and toxic (0 or 1; rows without either are
    left out, and a document with several labels counts as toxic if one says so).  Documents are
    chosen and ordered by the hash of their ID, so the same tables give the same model; only the
    chosen IDs, whose number `size` bounds, are sent to the scan of the texts.  Texts become slots
    where they are read, so the one task that fits the weights never holds a text.
    """
    docs, order = docs.select("doc_id", "text"), F.xxhash64("id").alias("order")
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
              .join(docs.select(F.col("doc_id").alias("id")).distinct(), "id", "left_semi")
              .select("id", "toxic", order).orderBy("order", "id").limit(size))

    @F.pandas_udf("binary")
    def distinct_slots(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(features(t)).astype(np.int32).tobytes() for t in texts])

    examples = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).select(
        "order", "id", distinct_slots(docs["text"].cast("string")).alias("slots"), "toxic")

    def run(table: pa.Table) -> pa.Table:
        ids, first = table["id"].to_pylist(), {}
        for at in pc.sort_indices(table, [("order", "ascending"), ("id", "ascending")]).to_pylist():
            first.setdefault(ids[at], at)
        slots = [np.frombuffer(table["slots"][at].as_buffer(), np.int32) for at in first.values()]
        labels = [table["toxic"][at].as_py() for at in first.values()]
        return pa.Table.from_pandas(fit(slots, labels), preserve_index=False)

    fitted = examples.groupBy().applyInArrow(run, "slot long, weight double").toPandas()
    return fitted.sort_values("slot", ignore_index=True)


def score(text: Column, model: pd.DataFrame) -> Column:
    """Probability that a text is toxic, from the whole text; null and empty texts get the bias.

    A model that learnt from no label calls nothing toxic: its scores are 0."""
    if model.empty:
        return F.lit(0.0)
    slots, values = model["slot"].to_numpy(), model["weight"].to_numpy()

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = np.zeros(SLOTS, bool)
        weights = np.zeros(SLOTS + 1)
        weights[slots] = values
        known[slots[slots >= 0]] = True
        for texts in batches:
            sums = []
            for text in texts:
                at = features(text)
                sums.append(weights[np.unique(at[known[at]])].sum() + weights[-1])
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), dtype="float64")

    return scored(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the ID, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text).

    The model learns from labelled documents that are not held out.  Without any labels all scores
    are 0; repeated rows are scored alike; an empty table gives an empty result.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False))
                         .alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the model does not call toxic, unchanged."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(score(F.col("text"), model) < 0.5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return classify(spark.read.parquet(f"{data_dir}/documents.parquet"),
                    spark.read.parquet(f"{data_dir}/labels.parquet"))
