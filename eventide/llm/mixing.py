"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.common import stored, table

#: Greatest mean that one distribution table covers. A higher rate is the sum of equal draws below it,
#: so a source's row stays small however often its documents repeat.
LARGEST_MEAN = 64


def uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends on the keys alone (53 bits of their hash)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2 ** 53))


def tempered_weights(docs: DataFrame, power: float = 0.5, source: str = "source") -> DataFrame:
    """A target weight per source: its number of documents to ``power`` (1 keeps the mix, 0 levels it)."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, size: int | None = None, source: str = "source") -> DataFrame:
    """Per source ``(source, rate, draws, steps)``: the mean number of copies, and how to draw one.

    The number of copies is the sum of ``draws`` Poisson numbers, whose distribution function is ``steps``.

    ``weights`` has one row ``(source, weight)`` for each source that takes part; weights need not sum to
    one, and ``size`` is the expected number of rows of the mix (default: as many as there are documents).
    """
    counts = docs.groupBy(F.col(source).alias("s")).agg(F.count("*").alias("n"))
    known = counts.join(weights.where("weight > 0"), F.col("s").eqNullSafe(F.col("source"))).select("s", "n", "weight")
    n, w = known.agg(F.sum("n"), F.sum("weight")).first()
    if not n:
        return known.select(F.col("s").alias("source"), F.lit(0.0).alias("rate"), F.lit(1).alias("draws"), F.array().cast("array<double>").alias("steps"))
    rates = known.select("s", (F.col("weight") / F.lit(w) * F.lit(float(size or n)) / F.col("n")).alias("rate"))
    rates = rates.withColumn("draws", F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")).withColumn("mean", F.col("rate") / F.col("draws"))
    upto = F.ceil(F.col("mean") + 12 * F.sqrt("mean") + 30).cast("int")
    terms = rates.withColumn("k", F.explode(F.sequence(F.lit(0), upto)))
    source_key = ["s", "rate", "draws"]
    run = Window.partitionBy(*source_key).orderBy("k")
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)).cast("double"))).over(run)
    chance = terms.withColumn("p", F.exp(F.col("k") * F.log("mean") - F.col("mean") - log_factorial))
    steps = chance.withColumn("c", F.sum("p").over(run)).groupBy(*source_key).agg(F.sort_array(F.collect_list("c")).alias("steps"))
    return steps.select(F.col("s").alias("source"), "rate", "draws", "steps")


def mix(docs: DataFrame, weights: DataFrame, size: int | None = None, seed: int = 0,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Repeat documents so that each source gets its target share, and shuffle the copies globally.

    A document of a source with mean rate r appears k times, where k inverts the Poisson(r) distribution
    at a number hashed from its id, its text and ``seed``: the same input gives the same mix on any
    cluster, and no document needs to know of another. A rate below one leaves documents out by design.

    Returns the columns of ``docs`` and ``copy`` (1 to k), which replaces a column of that name. Sources
    without a positive weight take no part; a null source is a source of its own; documents with null or
    equal ids are told apart by text, and rows equal in both get equal counts. Empty input gives no rows.
    """
    rates = stored(repetition_rates(docs, weights, size, source), "rates")
    rates = rates.select(F.struct("source", "draws", "steps").alias("_rate"))
    whole = docs.select(F.struct("*").alias("_doc"))
    drawn = whole.join(rates, F.col(f"_doc.`{source}`").eqNullSafe(F.col("_rate.source")))
    at = F.transform(F.sequence(F.lit(1), F.col("_rate.draws")), lambda draw: uniform(F.col(f"_doc.`{doc_id}`"), F.col(f"_doc.`{text}`"), F.lit(seed), draw))
    times = F.aggregate("_at", F.lit(0), lambda n, x: n + F.size(F.filter("_rate.steps", lambda c: c <= x)))
    copies = (drawn.withColumn("_at", at).withColumn("_n", times).where("_n > 0")
              .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
              .withColumn("_key", F.xxhash64(f"_doc.`{doc_id}`", "_copy", F.lit(seed + 1), f"_doc.`{text}`")))
    shuffled = copies.repartition("_key").sortWithinPartitions("_key")
    kept = [F.col(f"_doc.`{c}`") for c in docs.columns if c != "copy"]
    return shuffled.select(*kept, F.col("_copy").alias("copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, mixed so that a source's share follows the square root of its size."""
    docs = table(spark, data_dir, "documents")
    return mix(docs, tempered_weights(docs))
