"""Repeated passages, found by digests of the units that a text falls into.

A unit ends with a line, with a sentence and after every word whose hash says
so, about one in four. Units therefore start and end at the same words wherever
a passage stands, also in the middle of other sentences. Each digest covers
neighbouring units of eight words or more, since shorter ones repeat by chance;
white space and the case of A-Z don't matter. Digests are grouped over all
documents. The occurrence in the document with the smallest id stays. Elsewhere
neighbouring repeated units are cut if they have 25 words or more together, so
that short phrases that many texts share (a licence, a greeting) stay.

Where a text has no spaces, each character is read like a quarter of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm.arrays import chunks, run_hashes, text_bytes, word_hashes, word_spans
from invsync.session import stored

#: Words in a repeated passage from which on it is cut.
LEAST_WORDS = 25
#: Words that a digest covers at least.
COVERED = 8
#: Bytes from which on a word is read character by character.
LONG = 60
#: Characters that count as one word there.
CHARACTERS = 4

_LAST = 2**63 - 1


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and weight (in characters) of each word or lone character, and where those of each text start."""
    starts, ends, bounds = word_spans(data, offsets)
    long = ends - starts > LONG
    if not long.any():
        return starts, ends, np.full(len(starts), CHARACTERS), bounds
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[long]] += 1
    edges[ends[long]] -= 1
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    alone = np.cumsum(edges, dtype=np.int8)[leads] > 0
    all_starts = np.concatenate((starts[~long], leads[alone]))
    all_ends = np.concatenate((ends[~long], np.append(leads[1:], len(data))[alone]))
    order = np.argsort(all_starts, kind="stable")
    weights = np.repeat([CHARACTERS, 1], [len(starts) - long.sum(), alone.sum()])
    return all_starts[order], all_ends[order], weights[order], np.searchsorted(all_starts[order], offsets)


def covered_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each digest its text, its value, and its start and end in bytes of that text."""
    starts, ends, weights, bounds = _tokens(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    hashes = word_hashes(data, starts, ends)
    lines = np.concatenate(([0], np.cumsum(data == 10, dtype=np.int32)))
    closes = np.isin(data[ends - 1], (33, 46, 63))
    closes[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    closes[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    cut = closes | (hashes & np.where(weights == 1, 4 * CHARACTERS - 1, 3).astype(np.uint64) == 0)
    before, least = np.concatenate(([0], np.cumsum(weights))), COVERED * CHARACTERS
    after = np.flatnonzero(cut) + 1
    begins = np.concatenate(([0], after[:-1]))
    # Forward from the start of each unit, and back from the end of each sentence and line.
    at = np.searchsorted(before[after], before[begins] + least)
    first, last = begins[at < len(after)], after[at[at < len(after)]]
    closed = np.flatnonzero(closes) + 1
    at = np.searchsorted(before[begins], before[closed] - least, "right") - 1
    first, last = np.concatenate((first, begins[at[at >= 0]])), np.concatenate((last, closed[at >= 0]))
    first, last = np.unique(np.stack((first, last)), axis=1) if len(first) else (first, last)
    text = np.searchsorted(bounds, first, "right") - 1
    inside = last <= bounds[text + 1]
    first, last, text = first[inside], last[inside], text[inside]
    return text, run_hashes(hashes, first, last).view(np.int64), starts[first] - offsets[text], ends[last - 1] - offsets[text]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        for first, last in chunks(offsets):
            text, digest, start, end = covered_units(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            rows = pa.array(first + text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start), pa.array(end)],
                ["digest", "rank", "text_key", "start", "end"],
            )


def _words(passage: str) -> int:
    return sum(1 if len(word.encode()) <= LONG else len(word) // CHARACTERS for word in passage.split())


def cut_passages(text: str, repeated: list[tuple[int, int]], least_words: int) -> tuple[str, list[tuple[int, int]]]:
    """The text without its longer repeated passages, and the start and end of each in the whole text.

    ``repeated`` has starts and ends in bytes. The white space character after a passage goes with it.
    """
    data, joined = text.encode(), []
    for start, end in sorted(repeated):
        if joined and (start <= joined[-1][1] or data[joined[-1][1] : start].isspace()):
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    left, cuts, read, at = [], [], 0, 0
    for start, end in joined:
        passage = data[start:end].decode()
        if _words(passage) >= least_words:
            own = data[read:start].decode()
            at += len(own)
            cuts.append((at, at + len(passage)))
            read = end + data[end : end + 1].isspace()
            at += len(passage) + read - end
            left.append(own)
    return "".join([*left, data[read:].decode()]), cuts


def without_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per row of ``docs``: ``id, text, removed, n_removed``.

    ``text`` is what remains, and ``removed`` lists the start and end (in code
    points of the original, end exclusive) of each passage cut. A passage that
    begins or ends inside a sentence may keep a few words there. Documents are
    ranked by id, then by a hash of their text; those without an id come last.
    Rows that repeat an id and its text count as one document. Null texts stay
    null, and texts without repeated passages stay as they are.
    """
    keyed = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("rank"),
        F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).cast("string").alias("text"),
    )
    found = keyed.select("rank", "text_key", "text").mapInArrow(_digests, "digest long, rank long, text_key long, start long, end long")
    place = F.struct("rank", "text_key", "start", "end")
    repeated = stored(found.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest"), "repeated")
    occurrences = stored(found.join(repeated, "digest", "left_semi"), "occurrences")
    # Written first, so that the join below can split a digest that very many documents have.
    firsts = stored(occurrences.groupBy("digest").agg(F.min(place).alias("first")), "firsts")
    # Within one document an occurrence that overlaps the first one is part of it.
    elsewhere = (F.col("rank") != F.col("first.rank")) | (F.col("text_key") != F.col("first.text_key")) | (F.col("start") >= F.col("first.end"))
    later = occurrences.join(firsts, "digest").filter((place > F.col("first")) & elsewhere)
    # At most the units of one document.
    by_document = later.groupBy("rank", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("units"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            done = [
                (text, []) if text is None or repeated is None else cut_passages(text, [(x["start"], x["end"]) for x in repeated], least_words)
                for text, repeated in zip(rows["text"], rows["units"])
            ]
            spans = [[{"start": start, "end": end} for start, end in cuts] for _, cuts in done]
            yield pd.DataFrame({"id": rows["id"].astype("Int64"), "text": [text for text, _ in done], "removed": spans, "n_removed": [len(x) for x in spans]})

    return (
        keyed.join(by_document, ["rank", "text_key"], "left")
        .select("id", "text", "units")
        .mapInPandas(cut, "id long, text string, removed array<struct<start:long,end:long>>, n_removed int")
    )


def without_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without passages that an earlier document has."""
    return without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("id", "doc_id")
