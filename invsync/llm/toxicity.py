"""Finding toxic passages by how much likelier their words are in toxic texts.

Every word has a score: the logarithm of how much more often toxic texts have
it than others. Counts are smoothed by Dirichlet priors: a word's prior is the
ratio of its first letters, so a rare form of a telling word tells, too. A
passage is a maximal stretch of words whose scores sum to more than any part
or extension of it. Texts without toxic passages have such stretches by
chance; how high those score in a text of a given length follows an
extreme-value distribution. Passages beyond it are significant, and a text is
scored by all of them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invsync.llm.arrays import chunks, run_hashes, text_bytes, word_spans
from invsync.session import stored

#: Labelled texts that the scores are learnt from.
SAMPLE = 20_000
#: Score from which on a text counts as toxic.
TOXIC = 0.3
#: Slots of the hashed tables of counts and scores, which bound the model's size.
SLOTS = 1 << 21
#: Bytes of a word's beginnings that lend it their ratio, shortest first.
BEGINNINGS = (4, 6, 8)
#: How many texts a prior counts for.
PRIOR = 4.0
#: Taken from every word's score, so that only words e times as frequent in toxic texts start a passage.
DRIFT = 1.0
#: Expected number of passages by chance, per text, below which one is significant.
CHANCE = 0.05

#: Letters, lower-cased; every other byte of ASCII ends a word.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_VALUES = np.random.default_rng(20250117).integers(0, 2**64, 256, dtype=np.uint64)


def _texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: their bytes, where each text starts, the words' starts and ends, where each text's words start, and the words' slots.

    A word has one slot for each of its beginnings and one for itself, as columns.
    """
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        part, own = _LETTERS[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        starts, ends, bounds = word_spans(part, own)
        slots = np.zeros((len(starts), len(BEGINNINGS) + 1), np.int64)
        if len(starts):
            values = _VALUES[part]
            for n, length in enumerate((*BEGINNINGS, None)):
                stops = ends if length is None else np.minimum(starts + length, ends)
                # A whole word differs from an equal beginning of others.
                slots[:, n] = (run_hashes(values, starts, stops) >> np.uint64(length is None)) % np.uint64(SLOTS)
        yield data[offsets[first] : offsets[last]], own, starts, ends, bounds, slots


def word_scores(counts: np.ndarray, slots: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The score of each word, given by its row of ``slots``.

    ``counts`` tells for both classes (others, toxic) in how many texts each
    slot occurs, and ``texts`` how many there are. The prior of each column of
    ``slots`` is the ratio of the column before it.
    """
    scale = texts[0] / max(texts[1], 1)  # how many other texts a toxic one stands for
    ratio = np.ones(len(slots))
    for column in slots.T:
        ratio = scale * (counts[1][column] + PRIOR * ratio) / (counts[0][column] + PRIOR * scale)
    return np.log(ratio) - DRIFT


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches of ``scores``: start, end (exclusive) and sum, in order.

    One pass over the positive scores. Each candidate keeps the running sums
    before and after it, and the last candidate before it that began lower. A
    new one merges with that candidate if the running sum has since risen.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, float(total[at]), float(total[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            start, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((start, end, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass
class Chance:
    """How high passages score by chance: more than ``x`` in a text of ``n`` words ``rate * n * exp(-decay * x)`` times."""

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fitted(cls, words: np.ndarray, best: np.ndarray) -> Chance:
        """The likeliest distribution for the best passages (0: none) of texts that aren't toxic."""
        some = best > 0
        if not some.any():
            return cls(1 / max(words.sum(), 1), 1.0)
        fits = []
        for decay in np.geomspace(0.05, 10, 100):
            rate = some.sum() / (words * np.exp(-decay * best)).sum()
            fits.append((some.sum() * math.log(rate * decay) - decay * best[some].sum(), rate, decay))
        return cls(*map(float, max(fits)[1:]))

    def evidence(self, score: np.ndarray, words: int) -> np.ndarray:
        """The negative logarithm of how many passages of at least this score chance gives such a text.

        A text without words has no passages either.
        """
        return self.decay * score - math.log(self.rate * max(words, 1))


@dataclass
class ToxicityModel:
    """Counts of slots by half of the sample and class, the distribution of chance, and the final scale."""

    counts: np.ndarray
    texts: np.ndarray
    chance: Chance
    offset: float = 0.0
    slope: float = 0.0

    def found(self, texts: pa.Array, without: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, list[tuple[int, int]]]]:
        """For each text its number of words, the scores of its passages, and their places as code points.

        ``without`` names for each text the half of the sample that must not score it.
        """
        place, whole = 0, self.counts.sum(axis=0, dtype=np.int32) if without is None else None
        for data, offsets, starts, ends, bounds, slots in _texts(texts):
            count = len(bounds) - 1
            if without is None:
                scores = word_scores(whole, slots, self.texts.sum(axis=0))
            else:
                halves = np.repeat(without[place : place + count], np.diff(bounds))
                scores = np.where(halves == 0, *(word_scores(self.counts[half], slots, self.texts[half]) for half in (1, 0)))
            letters = None
            for first, last, offset in zip(bounds[:-1].tolist(), bounds[1:].tolist(), offsets.tolist()):
                stretches = passages(scores[first:last])
                if stretches and letters is None:
                    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                spans = [tuple(int(letters[x] - letters[offset]) for x in (starts[first + a], ends[first + b - 1])) for a, b, _ in stretches]
                yield last - first, np.array([score for *_, score in stretches]), spans
            place += count

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-self.offset - self.slope * math.log1p(evidence)))


def total_evidence(evidence: np.ndarray) -> float:
    """All passages of a text together; those that chance gives more than once count for nothing."""
    return float(evidence[evidence > 0].sum())


def fitted_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """The model learnt from at most ``sample`` rows of ``labels`` (an id and ``toxic``, 0 or 1) and their texts.

    Labels that are null or neither 0 nor 1 are left out; of several labels of
    one id the greatest counts. Each half of the sample is scored by the counts
    of the other half to fit chance and scale. Without labels of both kinds
    every score is the share of toxic labels, or 0.5 without any.
    """
    spark = docs.sparkSession
    known = labels.filter(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("labelled_id")).agg(F.max("toxic").cast("int").alias("is_toxic"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample).withColumn("half", F.pmod(F.hash("labelled_id"), F.lit(2)))
    own = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).cast("string").alias("words"))
    texts = stored(own.join(F.broadcast(chosen), "labelled_id").select("half", "is_toxic", "words"), "toxicity-sample")  # a few numbers for each chosen row

    sizes = np.zeros((2, 2), np.int64)
    for row in texts.groupBy("half", "is_toxic").count().collect():  # 4 rows at most
        sizes[row.half, row.is_toxic] = row["count"]
    share = (sizes[:, 1].sum() + 1) / (sizes.sum() + 2)
    model = ToxicityModel(np.zeros((2, 2, SLOTS), np.uint16), sizes, Chance(), float(np.log(share / (1 - share))))
    if not sizes.all():
        return model

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, at = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(), 0
            for *_, bounds, slots in _texts(batch.column(2)):
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                each = np.unique(owner[:, None] * SLOTS + slots)
                keys, texts_with = np.unique(group[at + each // SLOTS] * SLOTS + each % SLOTS, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(texts_with)], ["slot", "texts"])
                at += len(bounds) - 1

    slot = F.col("slot") % SLOTS
    held = [F.sum(F.when(F.floor(F.col("slot") / SLOTS) == group, F.col("texts")).otherwise(0)).alias(f"held_{group}") for group in range(4)]
    counted = texts.mapInArrow(count, "slot long, texts long").groupBy(slot.alias("place")).agg(*held, F.sum("texts").alias("all"))
    # What a single text has stays at its prior. At most SLOTS rows of five numbers.
    table = counted.filter("all > 1").select("place", *(F.col(f"held_{group}").cast("int") for group in range(4))).toArrow()
    places = table["place"].to_numpy()
    for group in range(4):
        model.counts[group // 2, group % 2, places] = table[f"held_{group}"].to_numpy().astype(np.uint16)

    def measured(of: ToxicityModel, measure: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sent = spark.sparkContext.broadcast(of)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for words, scores, _ in sent.value.found(batch.column(2), batch.column(0).to_numpy()):
                    best = float(scores.max(initial=0))
                    rows.append((words, best if measure == "best" else total_evidence(sent.value.chance.evidence(scores, words))))
                words, values = map(list, zip(*rows)) if rows else ([], [])
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(words, pa.int64()), pa.array(values, pa.float64())], ["is_toxic", "words", "value"])

        found = texts.mapInArrow(score, "is_toxic int, words long, value double").toArrow()  # one row for each text of the sample
        return tuple(found[name].to_numpy() for name in ("is_toxic", "words", "value"))

    toxic, words, best = measured(model, "best")
    model.chance = Chance.fitted(words[(toxic == 0) & (words > 0)], best[(toxic == 0) & (words > 0)])
    toxic, _, evidence = measured(model, "evidence")
    model.offset, model.slope = _scale(np.log1p(evidence), toxic)
    return model


def _scale(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve from evidence to the chance of a toxic label, slightly drawn to zero."""
    inputs, weights = np.stack((np.ones(len(evidence)), evidence), axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (toxic - chance) - 0.01 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def scored_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic, and ``toxic_passages``.

    These replace any columns of those names. Each significant passage has its
    ``start`` and ``end`` (exclusive) in code points and its ``evidence``, the
    negative logarithm of how many such passages chance gives. Null texts are
    scored as empty ones. Nothing but the text affects a score.
    """
    kept = [name for name in docs.columns if name not in ("toxicity", "toxic_passages")]
    at, sent = kept.index(text_column), docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances, significant = [], []
            for words, scores, spans in sent.value.found(batch.column(at)):
                evidence = sent.value.chance.evidence(scores, words)
                chances.append(sent.value.probability(total_evidence(evidence)))
                significant.append([(*where, float(e)) for where, e in zip(spans, evidence) if e > -math.log(CHANCE)])
            columns = [pa.array(chances, pa.float64()), pa.array([[dict(zip(("start", "end", "evidence"), x)) for x in row] for row in significant], pa.list_(span))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, "toxicity", "toxic_passages"])

    passage = T.StructType().add("start", "long").add("end", "long").add("evidence", "double")
    return docs.select(*kept).mapInArrow(score, docs.select(*kept).schema.add("toxicity", "double").add("toxic_passages", T.ArrayType(passage)))


def scored_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every whole text of ``documents``; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out)
    scores = scored_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), fitted_toxicity(docs, labels))
    return scores.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_passages")
