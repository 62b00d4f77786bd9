"""Scoring documents for quality with an additive model of text statistics.

The statistics cover the whole text: how long words are, how many repeat the
word before, how many differ, and which kinds of characters a text has. The
model is fitted on a bounded sample of labelled texts and sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm.arrays import chunks, text_bytes, word_hashes, word_spans
from invsync.llm.boosting import AdditiveModel

#: Labelled texts that the model is fitted on.
SAMPLE = 20_000
#: Score from which on a document counts as good.
GOOD = 0.7

_KINDS = np.zeros((6, 256), bool)
_KINDS[0, 65:91] = True  # capitals
_KINDS[1, 97:123] = _KINDS[1, 128:] = True  # other letters
_KINDS[2, 48:58] = True  # digits
_KINDS[3, [33, 44, 46, 58, 59, 63]] = True  # marks of a sentence: ! , . : ; ?
_KINDS[4, [35, 36, 37, 38, 42, 43, 47, 60, 61, 62, 64, 92, 94, 95, 96, 123, 124, 125, 126]] = True  # symbols rare in prose
_KINDS[5, [10, 13]] = True  # line ends


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a text without words has zeros."""
    data, offsets = text_bytes(texts)
    rows = []
    for first, last in chunks(offsets):
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, bounds = word_spans(part, own)
        hashes, counts, size = word_hashes(part, starts, ends), np.diff(bounds), np.maximum(np.diff(own), 1)
        owner = np.repeat(np.arange(last - first), counts)

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.bincount(owner, flags, last - first) / np.maximum(counts, 1)

        sums = [np.concatenate(([0], np.cumsum(kind[part], dtype=np.int32))) for kind in _KINDS]
        shares = [(total[own[1:]] - total[own[:-1]]) / size for total in sums]
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        in_order = np.lexsort((hashes, owner))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[in_order][1:] != hashes[in_order][:-1]) | (owner[1:] != owner[:-1])
        letters = sums[0][ends] - sums[0][starts] + sums[1][ends] - sums[1][starts]
        exclaimed = per_text(part[np.maximum(ends - 1, 0)] == 33)
        features = [np.log1p(counts), per_text(ends - starts), per_text(again), per_text(new), per_text(letters == 0), exclaimed, *shares]
        rows.append(np.where(counts[:, None] > 0, np.stack(features, axis=1), 0.0))
    return np.concatenate(rows) if rows else np.zeros((0, 12))


def fitted_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> AdditiveModel:
    """The model fitted on at most ``sample`` rows of ``labels`` (an id and ``quality``, 0 or 1) and their texts.

    Labels that are null or neither 0 nor 1 are left out; of several labels of
    one id the smallest counts. Without labels every score is 0.5.
    """
    chosen = (
        labels.filter(F.col(id_column).isNotNull() & F.col("quality").isin(0, 1)).groupBy(F.col(id_column).alias("labelled")).agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(features), pa.list_(pa.float64()))], ["quality", "features"])

    # The sample has at most ``sample`` rows of two numbers.
    texts = docs.select(F.col(id_column).alias("labelled"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), "labelled")
    texts = texts.select(F.col("quality").cast("double"), "text")
    rows = texts.mapInArrow(described, "quality double, features array<double>").orderBy(F.xxhash64("features"), "quality").limit(2 * sample).toArrow().to_pandas()
    features = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, 12))
    return AdditiveModel(features, rows["quality"].to_numpy(float))


def scored_quality(docs: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` in place of any column of that name: the probability (0 to 1) that a text is good.

    Null texts are scored as empty ones. Nothing but the text affects a score.
    """
    kept = [name for name in docs.columns if name != "quality_score"]

    at = kept.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(text_features(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*kept, "quality_score"])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept).schema.add("quality_score", "double"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of three quarters of the ids; the others are held out."""
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def scored_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every whole text of ``documents``; a quarter of the ids is held out from fitting."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fitted_quality(docs, training_labels(spark.read.parquet(f"{root}/labels.parquet")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = scored_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scores.select("doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
