"""Mixing documents to target shares of tokens by source, language and topic.

Topics are clusters of texts by the words they use more than other texts of
their language. Iterative proportional fitting then scales the tokens of each
cell (source, language, topic) in turn to the wanted share of every source,
every language and every topic until all three hold. Documents are drawn with a
probability in proportion to the fitted weight of their cell.

Cells, targets and weights are tables, so every source and language has its own
target however many there are. All work on texts is done by Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.session import stored

#: Stands for null sources and languages.
OTHERS = "(others)"
PARTS = ("source", "lang", "topic")
#: By default a value's tokens weigh its share to this power less 1: below 1, large sources give way to small ones.
FLATTENING = 0.8
#: Values with a smaller share weigh like those that have this one, so that none needs many times its own tokens.
RARE = 0.1
#: Share of all tokens to draw at most.
KEEP = 0.8

TOPICS = 8
#: Numbers that describe the words of a text.
WIDTH = 64
#: Words that a text must have for its own words to count half.
FEW_WORDS = 50


def with_topics(described: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``described`` (``lang`` and the array ``usage``, among others) with the column ``topic`` in place of ``usage``.

    ``usage`` is compared with the mean of its language, so that topics are not languages.
    """
    means = described.groupBy("lang").agg(vector_to_array(Summarizer.mean(array_to_vector("usage"))).alias("mean"))
    own = described.join(stored(means, "means"), "lang").withColumn("features", array_to_vector(F.zip_with("usage", "mean", lambda a, b: a - b)))
    if described.isEmpty():
        return described.drop("usage").withColumn("topic", F.lit("0"))
    model = KMeans(k=topics, seed=1, maxIter=10, predictionCol="cluster").fit(own.select("features"))
    return model.transform(own).withColumn("topic", F.col("cluster").cast("string")).drop("usage", "mean", "features", "cluster")


def _shares(cells: DataFrame, tokens: Column) -> DataFrame:
    """``part, value, share``: the share that each source, language and topic has of the given tokens."""
    sums = [cells.groupBy(F.lit(part).alias("part"), F.col(part).alias("value")).agg(F.sum(tokens).alias("share")) for part in PARTS]
    total = cells.agg(F.sum(tokens)).first()[0] or 1
    return reduce(DataFrame.unionByName, sums).select("part", "value", (F.col("share") / F.lit(total)).alias("share"))


def _of_part(shares: DataFrame, part: str, name: str) -> DataFrame:
    return shares.filter(F.col("part") == part).select(F.col("value").alias(part), F.col("share").alias(name))


def evened_targets(cells: DataFrame, power: float = FLATTENING, rare: float = RARE) -> DataFrame:
    """``part, value, share``: the shares found once large sources, languages and topics weigh less.

    All three can hold at once, whichever cells there are.
    """
    own, weighed = stored(_shares(cells, F.col("tokens")), "shares"), cells
    for part in PARTS:
        weighed = weighed.join(_of_part(own, part, f"of_{part}"), part)
    weight = reduce(lambda a, b: a * b, (F.pow(F.greatest(F.col(f"of_{part}"), F.lit(rare)), F.lit(power - 1)) for part in PARTS))
    return _shares(stored(weighed.select(*PARTS, (F.col("tokens") * weight).alias("wanted")), "wanted"), F.col("wanted"))


def raked(cells: DataFrame, targets: DataFrame, sweeps: int = 50, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` (``source, lang, topic, tokens``) with ``weight``: the factor that brings all shares to their targets.

    ``targets`` has ``part, value, share``; values without one keep their own
    share, and the shares of each part are scaled to add up to 1. Sweeps end
    when no factor moves by more than ``tolerance``.
    """
    own = _shares(cells, F.col("tokens"))
    wanted = own.join(targets.select("part", "value", F.col("share").alias("target")), ["part", "value"], "left")
    wanted = stored(wanted.select("part", "value", F.coalesce("target", "share").alias("share")), "targets")
    sums = {row.part: row.sum for row in wanted.groupBy("part").agg(F.sum("share").alias("sum")).collect()}  # three rows at most
    fitted = cells.select("*", F.col("tokens").cast("double").alias("fitted"))
    for _ in range(sweeps if sums else 0):
        moved = F.lit(0.0)
        for part in PARTS:
            now = fitted.groupBy(part).agg(F.sum("fitted").alias("now"))
            factors = now.join(_of_part(wanted, part, "share"), part).select(
                part, F.when(F.col("now") > 0, F.col("share") / F.lit(sums[part] or 1.0) / F.col("now")).otherwise(0.0).alias(f"by_{part}")
            )
            fitted = fitted.join(factors, part).withColumn("fitted", F.col("fitted") * F.col(f"by_{part}"))
            # After the first part the shares add up to 1, so that settled factors are 1.
            moved = F.greatest(moved, F.abs(F.col(f"by_{part}") - 1))
        fitted = stored(fitted.select(*PARTS, "tokens", "fitted", F.when(F.col("fitted") > 0, moved).alias("moved")), "raked")
        if (fitted.agg(F.max("moved")).first()[0] or 0) <= tolerance:
            break
        fitted = fitted.drop("moved")
    total = fitted.agg(F.sum("tokens")).first()[0] or 1
    return fitted.select(*PARTS, "tokens", (F.col("fitted") * F.lit(total) / F.col("tokens")).alias("weight"))


def mixed(
    docs: DataFrame,
    source_column: str = "source",
    language_column: str = "lang",
    text_column: str = "text",
    targets: DataFrame | None = None,
    keep: float = KEEP,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with the column ``mix``: ``source, lang, topic, tokens, weight, probability, drawn``.

    ``targets`` (``part, value, share``) gives shares of sources, languages and
    topics; by default they are the shares found, evened out. The share ``keep``
    of all tokens is drawn, or less where the targets need more of a cell than
    it has. Null sources and languages count as ``(others)``. A text's tokens
    are its words; documents without any are drawn as the others of their cell,
    or always if the cell has none. The draw depends on the seed and the row's
    own values only, so a lost task draws the same rows again; rows that repeat
    exactly are drawn or left together. A column ``mix`` is replaced.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_column).cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    row = F.struct(*[name for name in docs.columns if name != "mix"])
    named = docs.select(
        row.alias("row"),
        F.coalesce(F.col(source_column).cast("string"), F.lit(OTHERS)).alias("source"),
        F.coalesce(F.col(language_column).cast("string"), F.lit(OTHERS)).alias("lang"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11) / F.lit(float(2**53))).alias("draw"),
        words.alias("words"),
    )
    counted = HashingTF(numFeatures=WIDTH, inputCol="words", outputCol="counts").transform(named)
    counted = counted.select("row", "source", "lang", "draw", F.size("words").cast("long").alias("tokens"), vector_to_array("counts", "float32").alias("counts"))
    usage = F.transform("counts", lambda n: (n / (F.col("tokens") + FEW_WORDS)).cast("float"))
    described = with_topics(stored(counted.select("row", "source", "lang", "draw", "tokens", usage.alias("usage")), "described"))

    cells = stored(described.groupBy(*PARTS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "cells")
    weights = stored(raked(cells, evened_targets(cells) if targets is None else targets), "weights")
    most = weights.agg(F.max("weight")).first()[0] or 1.0
    chance = F.coalesce(F.col("weight"), F.lit(1.0)) * F.lit(min(keep, 1 / most))
    return (
        described.join(weights.drop("tokens"), list(PARTS), "left").withColumn("probability", F.least(chance, F.lit(1.0)))
        .select("row.*", F.struct(*PARTS, "tokens", F.coalesce("weight", F.lit(1.0)).alias("weight"), "probability", (F.col("draw") < F.col("probability")).alias("drawn")).alias("mix"))
    )


def mixed_job(spark: SparkSession, root: str) -> DataFrame:
    """How the whole ``documents`` table is mixed: every document with its weight, probability and whether it is drawn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "lang", "text")
    return mixed(docs).select("doc_id", "source", "lang", *[f"mix.{name}" for name in ("topic", "tokens", "weight", "probability", "drawn")])
