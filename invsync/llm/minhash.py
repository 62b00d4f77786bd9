"""Near-duplicate documents by b-bit MinHash.

Documents whose sets of five-word shingles overlap by a given share (80 %
unless said otherwise) or more are linked, and linked documents form one component.

1. Each text gets 64 bands of 8 minima, or 40 from a threshold of 85 % on. Two
   texts above it share at least one band with a probability over 0.99999.
   Shorter bands would join unlike texts into large families.
2. Texts that share a band fall into one family. A family of any size is cut
   into blocks, and each pair of blocks is one small task.
3. In a task, the two lowest bits of 320 minima, packed into 80 bytes, tell
   by bit counts how similar two texts are, corrected for chance agreement.
   Pairs that may reach the threshold are confirmed on their full sets.

Exact copies are reduced to one row before step 1 and get their component back
at the end, so neither they nor near copies are ever expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm.arrays import mix, shingle_sets
from invsync.llm.components import connected_components
from invsync.session import stored

#: Minima whose bits estimate a similarity, and those in a band.
MINIMA, ROWS = 320, 8
#: Bands for similarities from 0.8 and from 0.85 on.
BANDS, FEWER_BANDS = 64, 40
SHINGLE_WORDS = 5
#: Share of common shingles among those of two texts from which on they are near duplicates.
SIMILARITY = 0.8
#: Five standard errors of a similarity of 0.8 estimated from 320 two-bit minima.
ESTIMATE_ERROR = 0.135
#: Texts in one block of a family; a task compares two blocks.
BLOCK = 100

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_MULTIPLY = (_FACTORS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_FLIP = _FACTORS.astype(np.uint32)
_FIRST_BITS = np.uint64(0x5555555555555555)


def minima(sets: list[np.ndarray], count: int = MINIMA) -> np.ndarray:
    """The smallest of each of ``count`` hashes over every set, none of them empty."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    out = np.empty((len(sets), count), np.uint32)
    if len(sets):
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes) - sizes
        for place in range(count):
            np.minimum.reduceat((values ^ _FLIP[place]) * _MULTIPLY[place], starts, out=out[:, place])
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of minima."""
    cells = mix(least.astype(np.uint64) + (np.arange(least.shape[1], dtype=np.uint64) << np.uint64(32)))
    return mix(cells.reshape(len(least), least.shape[1] // ROWS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The two lowest bits of every minimum, 32 minima in a 64-bit number."""
    low = (mix(least.astype(np.uint64)) & np.uint64(3)).reshape(len(least), -1, 32)
    return (low << (2 * np.arange(32, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)


def estimated_similarity(bits: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of packed rows, corrected for the quarter of bit pairs that agree by chance."""
    equal = np.zeros((len(bits), len(bits)), np.int64)
    for column in bits.T:
        differ = column[:, None] ^ column[None, :]
        equal += np.bitwise_count(~(differ | (differ >> np.uint64(1))) & _FIRST_BITS)
    return (equal / MINIMA - 0.25) / 0.75


def shared_counts(sets: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """How many members every two sets share."""
    members, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = times > 1
    rows, place = rows[common[place]], (np.cumsum(common) - 1)[place[common[place]]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(common.sum()), columns):
        part = slice(*np.searchsorted(place, [first, first + columns]))
        held = np.zeros((len(sets), columns), np.float32)
        held[rows[part], place[part] - first] = 1
        shared += held @ held.T
    return shared


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link table the first row that links reach."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _fingerprints(bands_each: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            ids, keys, texts = batch.columns
            digests, sizes, bands, pending = [], [], [], []

            def flush() -> None:
                if pending:
                    bands.extend(band_keys(minima(pending, bands_each * ROWS)).tolist())
                    pending.clear()

            held = 0
            for shingles in shingle_sets(texts, SHINGLE_WORDS):
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                sizes.append(len(shingles))
                if not len(shingles):
                    flush()
                    bands.append([])
                    continue
                pending.append(shingles)
                held += len(shingles)
                if held > 1 << 18:
                    flush()
                    held = 0
            flush()
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "digest", "bands"],
            )

    return read


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *kept, texts = batch.columns
        start, size = 0, 0
        sets: list[np.ndarray] = []
        for place, shingles in enumerate(shingle_sets(texts, SHINGLE_WORDS), 1):
            sets.append(shingles)
            size += len(shingles)
            if size > 1 << 18 or place == len(texts):
                bits = packed_bits(minima(sets))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(start, len(sets)) for c in kept]
                    + [pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([x.tobytes() for x in bits], pa.binary())],
                    ["id", "family", "block", "blocks", "shingles", "bits"],
                )
                start, size, sets = place, 0, []


def _confirmed(similarity: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Finds the links between two blocks, as a star for each group of linked texts."""

    def confirmed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = rows["block"].to_numpy()
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        possible = estimated_similarity(bits) >= similarity - ESTIMATE_ERROR
        possible &= (block[:, None] != block[None, :]) | (key[1] == key[2])
        np.fill_diagonal(possible, False)
        some = np.flatnonzero(possible.any(axis=1))
        if not len(some):
            return pd.DataFrame({"one": [], "other": []}).astype("int64")
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].iloc[some]]
        shared = shared_counts(sets)
        sizes = np.array([len(x) for x in sets])
        united = sizes[:, None] + sizes[None, :] - shared
        linked = possible[np.ix_(some, some)] & (shared / united >= similarity)
        roots = local_roots(linked)
        ids = rows["id"].to_numpy()[some]
        moved = roots != np.arange(len(roots))
        return pd.DataFrame({"one": ids[roots[moved]], "other": ids[moved]})

    return confirmed


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``id, text_key, n_shingles, component, kept``.

    ``component`` is the smallest id reachable by links, and ``kept`` marks the
    document that has it. Texts are lower-cased (A-Z) and cut at white space; a
    text of fewer than five words is one shingle; null texts and texts without
    words have none and link with nothing. If an id occurs in several rows, one
    of its texts counts (that with the smallest ``text_key``, a hash of the
    text). Rows without an id are returned unlinked, each kept. Other columns
    of ``docs`` play no part. ``similarity`` is at least 0.8, for which the bands
    are chosen.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).cast("string").alias("text"))
    found = stored(
        texts.mapInArrow(_fingerprints(FEWER_BANDS if similarity >= 0.85 else BANDS), "id long, text_key long, n_shingles long, digest binary, bands array<long>"), "fingerprints"
    )
    rows = found.filter("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("text_key", "n_shingles", "digest")).alias("row")).select("id", "row.*")
    rows = stored(rows, "documents")
    copies = stored(rows.filter("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("id", "text_key")).alias("first")), "copies")
    firsts = copies.select("first.id", "first.text_key")

    bands = found.join(firsts, ["id", "text_key"], "left_semi").select("id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last")
    families = stored(
        connected_components(bands.join(leaders.select("band", "leader"), "band").filter("id > leader").select("id", "leader")), "families"
    )
    families = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())
    sizes = families.groupBy(F.col("component").alias("family")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (
        families.join(sizes, families["component"] == sizes["family"])
        .join(firsts, "id")
        .select("id", "text_key", "family", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "blocks")
    )
    sets = (
        texts.join(members, ["id", "text_key"])
        .select("id", "family", "block", "blocks", "text")
        .mapInArrow(_full_sets, "id long, family long, block int, blocks int, shingles binary, bits binary")
    )
    links = (
        sets.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
        .select("family", "low", "high", "id", "block", "shingles", "bits")
        .groupBy("family", "low", "high")
        .applyInPandas(_confirmed(similarity), "one long, other long")
    )
    joined = connected_components(links).withColumnRenamed("id", "first_id")
    of_copies = copies.select("digest", F.col("first.id").alias("first_id")).join(joined, "first_id", "left")
    component = F.coalesce("component", "first_id", "id")
    linked = rows.join(of_copies, (rows["digest"] == of_copies["digest"]) & (rows["n_shingles"] > 0), "left").select(
        "id", "text_key", "n_shingles", component.alias("component"), (F.col("id") == component).alias("kept")
    )
    unnamed = found.filter("id IS NULL").select(
        "id", "text_key", "n_shingles", F.lit(None).cast("long").alias("component"), F.lit(True).alias("kept")
    )
    return linked.unionByName(unnamed)


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest id stays, once."""
    kept = near_duplicates(docs, id_column, text_column, similarity).filter("kept AND id IS NOT NULL").select("id", "text_key")
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.struct("*").alias("row"))
    once = keyed.join(kept, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    return once.unionByName(keyed.filter("id IS NULL")).select("row.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table, of texts that overlap by 85 % or more."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), similarity=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
