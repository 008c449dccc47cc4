"""Temperature mixing: flatten the shares of the sources by one exponent, then draw to budget.

A source with token share s gets weight s^a / sum(s^a).  The exponent a is the smallest in [0, 1]
(the flattest mixture) that respects a limit on how often a source repeats, a target entropy, or
both.  Budgets are realised as block permutations: a source is read in whole passes, each in its
own random order, and the last pass stops at the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from fleetlens.sources.workspace import materialize

MAX_REPETITION = 2.0
GRID = 32  # exponents tried per pass over the source table
SLICES_LOG2 = 12  # slices of the permutation in which a budget's cut is searched


def word_count(text: Column) -> Column:
    """Tokens of a text, counted as words between white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _permutation(doc_id: Column, block: Column, seed: int) -> Column:
    """The place of a document in one pass over its source, as a signed 64-bit key."""
    return F.xxhash64(F.lit(seed), block.cast("long"), doc_id)


def fit_exponent(sources: DataFrame, max_repetition: float | None = MAX_REPETITION,
                 target_entropy: float | None = None, budget: int | None = None) -> dict:
    """Bisect the exponent over `sources` (tokens), GRID ways at a time.

    Entropy and repetition are sums and extremes over sources, so each pass is one small
    aggregation and the source table stays distributed.  Returns exponent, norm (the sum of s^a),
    tokens and budget; the default budget is the smallest that reads every source at least once.
    """
    shares = sources.where("tokens > 0")
    total = shares.agg(F.sum("tokens")).first()[0] or 0
    low, high = 0.0, 1.0
    if not total:
        return {"exponent": 1.0, "norm": 1.0, "tokens": 0, "budget": budget or 0}
    log_share = F.log(F.col("tokens") / F.lit(float(total)))

    def measured(exponents: list[float]) -> list:
        a = F.explode(F.array(*map(F.lit, exponents))).alias("a")
        return (shares.select(log_share.alias("s"), a).groupBy("a")
                .agg(F.sum(F.exp(F.col("a") * F.col("s"))).alias("norm"),
                     F.sum(F.exp(F.col("a") * F.col("s")) * F.col("s")).alias("weighted"),
                     F.max((F.col("a") - 1) * F.col("s")).alias("most"),
                     F.min((F.col("a") - 1) * F.col("s")).alias("least"))
                .select("a", "norm", (F.log("norm") - F.col("a") * F.col("weighted") / F.col("norm"))
                        .alias("entropy"),
                        (F.exp(F.col("most")) / F.col("norm") * (budget / total) if budget
                         else F.exp(F.col("most") - F.col("least"))).alias("repetition"),
                        (F.col("norm") * F.exp(-F.col("least")) * total).alias("whole"))
                .orderBy("a").collect())

    def allowed(row) -> bool:
        return ((max_repetition is None or row["repetition"] <= max_repetition + 1e-9)
                and (target_entropy is None or row["entropy"] <= target_entropy))

    while high - low > 1e-7:
        step = (high - low) / GRID
        tried = measured([low + i * step for i in range(GRID + 1)])
        first = next((i for i, row in enumerate(tried) if allowed(row)), GRID)
        if first == 0:
            high = low
            break
        low, high = tried[first - 1]["a"], tried[first]["a"]
    fitted = measured([high])[0]
    return {"exponent": high, "norm": fitted["norm"], "tokens": total,
            "budget": budget or fitted["whole"]}


def plan(docs: DataFrame, size: Column, seed: int = 0, **limits) -> tuple[DataFrame, DataFrame]:
    """Per source: weight, passes read in full, and where the last pass stops.

    Returns (sized, sources): `sized` holds doc_id, source and tokens of every row; `sources` has
    one row per source with weight, repetition, whole_passes and cut (rows whose permutation key in
    the last pass is at most `cut` are read once more).  Only counts per source and slice of the
    permutation are gathered; the cut is exact to one document.
    """
    sized = materialize(docs.select("doc_id", "source", size.alias("tokens")), "mixture_sizes")
    totals = materialize(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")),
                         "mixture_sources")
    fit = fit_exponent(totals, **limits)
    share = F.col("tokens") / F.lit(float(fit["tokens"] or 1))
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(fit["exponent"])) / fit["norm"]
                    ).otherwise(0.0)
    repetition = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(float(fit["budget"]))
                        / F.col("tokens")).otherwise(1.0)
    sources = (totals.withColumn("weight", weight).withColumn("repetition", F.round(repetition, 9))
               .withColumn("whole_passes", F.floor("repetition"))
               .withColumn("rest", (F.col("repetition") - F.col("whole_passes")) * F.col("tokens"))
               .withColumnRenamed("source", "of").withColumnRenamed("tokens", "source_tokens"))
    sources = materialize(sources, "mixture_sources")

    same = F.col("source").eqNullSafe(F.col("of"))
    keyed = sized.join(sources, same).select(
        "of", "tokens", "rest", _permutation(F.col("doc_id"), F.col("whole_passes"), seed).alias("key"))
    keyed = keyed.withColumn("slice", F.shiftright("key", 64 - SLICES_LOG2))
    slices = keyed.groupBy("of", "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(W.partitionBy("of").orderBy("slice"))
    edge = (slices.withColumn("before", upto - F.col("tokens"))
            .where((F.col("before") <= F.col("rest"))
                   & (F.col("before") + F.col("tokens") > F.col("rest")))
            .select(F.col("of").alias("edge_of"), F.col("slice").alias("edge_slice"), "before"))
    edge = materialize(edge, "mixture_edges")
    inside = keyed.join(edge, F.col("of").eqNullSafe(F.col("edge_of"))
                        & (F.col("slice") == F.col("edge_slice")))
    running = F.col("before") + F.sum("tokens").over(W.partitionBy("edge_of").orderBy("key"))
    cuts = (inside.withColumn("running", running).groupBy("edge_of")
            .agg(F.max(F.when(F.col("running") <= F.col("rest"), F.col("key"))).alias("last"),
                 F.first("edge_slice").alias("edge_slice")))
    slice_start = F.shiftleft(F.col("edge_slice"), 64 - SLICES_LOG2) - F.lit(1)
    lowest = F.lit(-(2 ** (SLICES_LOG2 - 1)))
    cut = F.when(F.col("last").isNotNull(), F.col("last")).when(
        F.col("edge_slice") > lowest, slice_start)
    sources = sources.join(cuts, F.col("of").eqNullSafe(F.col("edge_of")), "left").select(
        F.col("of").alias("source"), "source_tokens", "weight", "repetition", "whole_passes",
        cut.alias("cut"))
    return sized, materialize(sources, "mixture_sources")


def _drawn(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """`rows` (row, source, doc_id) once per pass that reads them, with block and position."""
    picked = sources.select(F.col("source").alias("of"), F.struct("*").alias("drawn"))
    extra = (F.coalesce(_permutation(F.col("doc_id"), F.col("drawn.whole_passes"), seed)
                        <= F.col("drawn.cut"), F.lit(False))).cast("long")
    passes = F.col("drawn.whole_passes") + extra
    joined = rows.join(picked, F.col("source").eqNullSafe(F.col("of"))).where(passes > 0)
    blocks = joined.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
    place = _permutation(F.col("doc_id"), F.col("block"), seed) / F.lit(2.0 ** 64) + 0.5
    return blocks.withColumn("position", (F.col("block") + place)
                             / F.greatest(F.col("drawn.repetition"), F.lit(1e-9)))


def mix(docs: DataFrame, size: Column | None = None, seed: int = 0, **limits) -> DataFrame:
    """The mixture as (doc_id, source, tokens, block, position, weight, repetition).

    One row per document and pass that reads it; ordering by `position` (0 to about 1) interleaves
    the sources at their weights from beginning to end.  `limits` are those of `fit_exponent`.  With the default
    budget no document is left out.  A null source is a source of its own; documents without words
    are read in every whole pass of their source, and a source without any words once; copies of a
    row are read alike; an empty table gives an empty mixture.
    """
    sized, sources = plan(docs, word_count(F.col("text")) if size is None else size, seed, **limits)
    return _drawn(sized, sources, seed).select(
        "doc_id", "source", "tokens", "block", "position",
        F.col("drawn.weight").alias("weight"), F.col("drawn.repetition").alias("repetition"))


def draw(docs: DataFrame, size: Column | None = None, seed: int = 0, **limits) -> DataFrame:
    """`docs` with every row repeated as the mixture reads it, and no other change."""
    _, sources = plan(docs, word_count(F.col("text")) if size is None else size, seed, **limits)
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id")
    return _drawn(rows, sources, seed).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that no source is read more than twice as often as another."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
