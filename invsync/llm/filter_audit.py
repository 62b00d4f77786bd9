"""How text filters interact: what each removes, in every order of applying them.

Words are encoded by one dictionary of the whole corpus, and the documents
become the rows of a sparse matrix of word counts, stored in shards of
compressed sparse rows. A row's sum is the number of words, its number of
entries that of different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invsync.llm.arrays import chunks, text_bytes, word_spans
from invsync.llm.shards import SHARD_BYTES, entries, lists, shard_number
from invsync.session import stored

#: The filters, each a bit of a document's failures in this order: too few words, too many
#: repeated words, too many capitals, symbols rare in prose, a copy of an earlier text.
FILTERS = "ABCDE"
FEWEST_WORDS, FEWEST_DIFFERENT_PERCENT, MOST_CAPITALS_PERCENT, SYMBOLS = 50, 65, 5, "#$%&*|"


def _shard_schema(row: T.DataType) -> T.StructType:
    lists_of = {"rows": row, "starts": T.IntegerType(), "words": T.IntegerType(), "counts": T.IntegerType()}
    schema = T.StructType().add("shard", T.LongType())
    for name, kind in lists_of.items():
        schema.add(name, T.ArrayType(kind))
    return schema


def word_matrix(docs: DataFrame, row_column: str, text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents' word counts as compressed sparse rows, and the dictionary of the words.

    A word is a run of characters other than ASCII white space, taken as it is
    written. ``row_column`` holds what names a document's row, of any type, a
    struct of several columns too. The first table has one row per shard:
    ``rows``; where each row starts in ``words`` and ``counts`` (with one entry
    more, the end); ``words``, their numbers in the second table (``word`` as
    bytes, ``number``). Null texts have no words.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in chunks(offsets, SHARD_BYTES // 2):
                part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                terms, places, counts, starts = _counted(part, own)
                columns = [pa.array([shard_number(made)]), *map(lists, (batch.column(0).slice(first, last - first), starts, places, counts, terms))]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "rows", "starts", "words", "counts", "terms"])
                made += 1

    row = T.ArrayType(docs.schema[row_column].dataType).toNullable().elementType
    texts = docs.select(row_column, F.col(text_column).cast("string"))
    shards = stored(texts.mapInArrow(local, _shard_schema(row).add("terms", T.ArrayType(T.BinaryType()))), "word-shards")
    words = entries(shards, "terms").withColumnRenamed("terms", "word")
    first, second = F.xxhash64("word"), F.xxhash64(F.lit(1), "word")
    # A word's number is its hash. Words that share one are told apart by another hash and numbered by that:
    # about 3 among ten billion words, so they fit into the expression.
    seen = words.groupBy(first.alias("number")).agg(F.min(second).alias("low"), F.max(second).alias("high"))
    clashes = [row.number for row in seen.filter("low != high").select("number").collect()]

    def number(word: Column) -> Column:
        return F.when(F.xxhash64(word).isin(clashes), F.xxhash64(F.lit(1), word)).otherwise(F.xxhash64(word)) if clashes else F.xxhash64(word)

    # An expression, so that whoever needs no words doesn't read them.
    matrix = shards.withColumn("words", F.transform("words", lambda place: number(F.get("terms", place)))).drop("terms")
    return matrix, words.select("word", number(F.col("word")).alias("number")).distinct()


def _counted(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of some texts, and for each text which of them it has and how often."""
    starts, ends, bounds = word_spans(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    places = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)]).dictionary_encode()
    size = max(1, len(words.dictionary))
    keys = np.repeat(np.arange(len(offsets) - 1) * size, np.diff(bounds)) + words.indices.to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    rows = np.searchsorted(keys, np.arange(len(offsets)) * size)
    return words.dictionary.cast(pa.binary()), (keys % size).astype(np.int32), counts.astype(np.int32), rows.astype(np.int32)


def row_totals(matrix: DataFrame) -> DataFrame:
    """For each row of a word matrix its sum ``n_words`` and its number of entries ``n_different``."""

    def totals(row: Column, at: Column) -> Column:
        first, size = F.get("starts", at), F.get("starts", at + 1) - F.get("starts", at)
        words = F.aggregate(F.slice("counts", first + 1, size), F.lit(0).cast("long"), lambda total, count: total + count)
        return F.struct(row.alias("row"), words.alias("n_words"), size.cast("long").alias("n_different"))

    return matrix.select(F.inline(F.transform("rows", totals)))


def filter_interactions(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What each filter removes from each part of the corpus, at each step of every order of the filters.

    A document fails A with fewer than 50 words; B if 100 times its different
    words are fewer than 65 times its words; C if more than 5 % of its
    characters are A-Z; D with any of ``#$%&*|``; E if its text equals that of
    a smaller id anywhere in ``docs``, removed or not. Null texts count as
    empty ones and null parts as ''. A null id comes after all others; of rows
    that share an id and a text, one is no copy.

    ``labels`` has the id, ``quality`` and ``toxic``; of several rows of an id
    the greatest values count. An empty ``docs`` gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    row = F.struct(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals > MOST_CAPITALS_PERCENT * F.length(text)).alias("C"),
        text.rlike(f"[{SYMBOLS}]").alias("D"),
    )
    matrix, _ = word_matrix(docs.select(row.alias("row"), text.alias("text")), "row")
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    few = F.col("n_words") < FEWEST_WORDS
    repeated = 100 * F.col("n_different") < FEWEST_DIFFERENT_PERCENT * F.col("n_words")
    bits = [few, repeated, F.col("C"), F.col("D")]
    failing = sum((bit.cast("int") * 2**n for n, bit in enumerate(bits)), F.lit(0))
    flagged = stored(
        row_totals(matrix).select("row.*", "n_words", "n_different").join(known, "id", "left")
        .select("id", "part", "digest", failing.alias("fails"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")),
        "flagged",
    )
    # All but the first document of each text fail E: count all as failing, then move the first ones over.
    first = F.min(F.struct(F.col("id").isNull(), "id", "part", "fails", "good", "toxic")).alias("first")
    firsts = flagged.groupBy("digest").agg(first).select("first.part", "first.fails", "first.good", "first.toxic", F.lit(1).alias("n"))
    copies = flagged.select("part", (F.col("fails") + 16).alias("fails"), "good", "toxic", F.lit(1).alias("n"))
    taken = firsts.select("part", (F.col("fails") + 16).alias("fails"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic"), F.lit(-1).alias("n"))
    cells = firsts.unionByName(copies).unionByName(taken).groupBy("part", "fails").agg(*(F.sum(name).cast("long").alias(name) for name in ("n", "good", "toxic")))
    return _all_orders(cells)


def _all_orders(cells: DataFrame) -> DataFrame:
    """The report for every order, from the number of documents of each part and set of failed filters."""
    spark = cells.sparkSession
    # What a step removes depends on the filter and the set of earlier ones alone: 80 cases in place of 600.
    cases = [(earlier, 2**n) for n in range(5) for earlier in range(32) if not earlier & 2**n]
    steps = [
        ("".join(FILTERS[n] for n in order), step + 1, sum(2**n for n in order[:step]), 2 ** order[step])
        for order in permutations(range(5)) for step in range(5)
    ]
    case = F.explode(F.array(*(F.struct(F.lit(earlier).alias("earlier"), F.lit(own).alias("own")) for earlier, own in cases)))
    fails, earlier, own = F.col("fails"), F.col("case.earlier"), F.col("case.own")
    past = fails.bitwiseAND(earlier) != 0
    fails_own = fails.bitwiseAND(own) != 0

    def total(condition, column: str = "n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    counted = cells.withColumn("case", case).groupBy("part", earlier.alias("earlier"), own.alias("own")).agg(
        total(~past & ~fails_own).alias("kept"), total(~past & fails_own).alias("removed"), total(past & fails_own).alias("redundant"),
        total(fails == own).alias("unique_fails"), total(~past & fails_own, "good").alias("good_lost"), total(~past & fails_own, "toxic").alias("toxic_lost"),
    )
    orders = spark.createDataFrame(steps, "filter_order string, step int, earlier int, own int")  # 600 rows
    report = counted.join(F.broadcast(orders), ["earlier", "own"])
    shares = report.groupBy("part", "own").agg(F.sum("removed").cast("long").alias("shapley"))
    return report.join(shares, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    """The filters' interactions in each source of ``documents``."""
    return filter_interactions(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
