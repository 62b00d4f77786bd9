"""Aligning the tokens of two tokenizers over the same texts.

Where both tokenizers end a token at the same byte, the text is cut. Tokens
between two neighbouring cuts form a group: they cover the same bytes, so each
one of the first tokenizer is linked with each of the second. The cuts are
found by dividing: look for a common end near the middle of a stretch, go on
with both halves, and stop where a stretch has none.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invsync.llm.arrays import chunks
from invsync.llm.shards import entries, lists, shard_number, with_values
from invsync.session import stored

SPACE = "▁"
#: Where a byte-level vocabulary of this kind splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from which on a text may hold a run too long for the faster encoder; the slower one gives the same ids.
LONG = 1 << 18
#: Bits for an id where a text's place and two ids are packed into one number.
ID_BITS = 20
#: Bytes of text in one shard; a single longer text has a shard of its own. Links take several times the memory of their text.
PIECE_BYTES = 1 << 22
#: Shards in one file, which a reader may hold in memory together.
FILE_SHARDS = 8
#: Links expanded at once; a group with more is reduced to its different ids first.
MOST_LINKS = 1 << 16
#: Separators after a token: within one side of a group, between the sides, and after the group.
_AFTER = (b",", b"|", b";")


def common_ends(first: np.ndarray, second: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``first`` also occur in the ascending ``second``.

    ``lasts`` are the places in ``first`` of ends known to be common, such as
    the ends of texts; the last place must be one. All stretches between them
    advance together: each looks outwards from its middle for a common end,
    found by bisection in ``second``, and is divided there.
    """
    common = np.zeros(len(first), bool)
    common[lasts] = True
    low, high = np.concatenate(([0], lasts[:-1] + 1)), lasts.copy()  # places from low up to high, without it
    while len(low):
        open_ones = high > low
        low, high = low[open_ones], high[open_ones]
        middle, found = (low + high) // 2, np.full(len(low), -1)
        searching, step = np.arange(len(low)), 0
        while len(searching):
            # Steps 0, -1, 1, -2, 2, ... reach both edges of a stretch in turn.
            places = middle[searching] + (step // 2 if step % 2 == 0 else -(step // 2) - 1)
            inside = (places >= low[searching]) & (places < high[searching])
            ends = first[np.where(inside, places, 0)]
            at = np.minimum(np.searchsorted(second, ends), len(second) - 1)
            hit = inside & (second[at] == ends)
            found[searching[hit]] = places[hit]
            reach = (step + 1) // 2
            left = (middle[searching] - reach >= low[searching]) | (middle[searching] + reach < high[searching])
            searching, step = searching[~hit & left], step + 1
        cut = found >= 0
        common[found[cut]] = True
        low, high = np.concatenate((low[cut], found[cut] + 1)), np.concatenate((found[cut], high[cut]))
    return common


class Pair:
    """The two tokenizers of a task, with the bytes that each id stands for."""

    def __init__(self, byte_level: str, piece_model: str):
        import sentencepiece
        import tiktoken
        import tokenizers

        text, letters = json.loads(byte_level), _byte_letters()
        special = {token["id"] for token in text["added_tokens"]}
        spelt = {number: bytes(letters[x] for x in token) for token, number in text["model"]["vocab"].items() if number not in special}
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in text["model"]["merges"])
        if any(spelt.get(256 + n) != bytes(letters[x] for x in "".join(merge)) for n, merge in enumerate(merges)):
            raise ValueError("the ids of the byte-level vocabulary must follow the order of its merges")
        # Special tokens are left out, so their strings are ordinary text.
        self.first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks={token: n for n, token in spelt.items()}, special_tokens={})
        self.long_first = tokenizers.Tokenizer.from_str(byte_level)
        self.long_first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.first_bytes = np.full(max(spelt) + 1, b"", object)
        self.first_bytes[list(spelt)] = list(spelt.values())
        pieces = [self.second.id_to_piece(n) for n in range(self.second.get_piece_size())]
        self.second_bytes = np.array(
            [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(n) else piece.replace(SPACE, " ").encode() for n, piece in enumerate(pieces)], object
        )
        self.sizes = [np.array([len(x) for x in spelt], np.int64) for spelt in (self.first_bytes, self.second_bytes)]
        most = max(len(self.first_bytes), len(self.second_bytes))
        #: Each id in decimal with each separator after it.
        self.names = np.array([str(n).encode() + after for n in range(most) for after in _AFTER], object)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text by both tokenizers; none where the tokens don't spell a space and the text."""
        firsts = [np.array(self._first_ids(" " + text) if text else [], np.int64) for text in texts]
        seconds = [np.array(ids, np.int64) for ids in self.second.encode(texts, num_threads=1)]
        none = np.zeros(0, np.int64)
        for n, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or b"".join(self.first_bytes[firsts[n]]) != whole or b"".join(self.second_bytes[seconds[n]]) != whole:
                firsts[n] = seconds[n] = none
        return firsts, seconds

    def _first_ids(self, text: str) -> list[int]:
        if len(text) <= LONG:
            return self.first.encode_ordinary(text)
        return self.long_first.encode(text, add_special_tokens=False).ids


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it is a visible one, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [n for n in range(256) if n not in visible]
    return {chr(n): n for n in visible} | {chr(256 + place): n for place, n in enumerate(others)}


@lru_cache(maxsize=1)
def _pair(byte_level: str, piece_model: bytes) -> Pair:
    return Pair(byte_level, piece_model)


def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and where each text's ids start."""
    return np.concatenate(parts) if parts else np.zeros(0, np.int64), np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int64)


def _aligned(pair: Pair, texts: list[str]) -> dict[str, np.ndarray | list]:
    """Groups and links of some texts, the links as different id pairs of each text with how often they occur."""
    (a, a_starts), (b, b_starts) = map(_flat, pair.encode(texts))
    n_groups, links, digests = np.zeros(len(texts), np.int64), np.zeros((2, 0), np.int64), [""] * len(texts)
    if len(a):
        # Both sides of a text have the same bytes, so ends counted over all texts stay comparable.
        a_ends, b_ends = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
        filled = np.flatnonzero(np.diff(a_starts))
        a_last, b_last = common_ends(a_ends, b_ends, a_starts[filled + 1] - 1), np.zeros(len(b), bool)
        b_last[np.searchsorted(b_ends, a_ends[a_last])] = True
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        n_groups = np.diff(np.concatenate(([0], np.cumsum(a_last)))[a_starts])
        links = _links(a, b, a_group, b_group, np.repeat(np.arange(len(texts)), n_groups))
        # Tokens in the order of their groups, the first side of each before the second.
        a_places, b_places = np.arange(len(a)) + np.searchsorted(b_group, a_group), np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        names = np.zeros(len(a) + len(b), np.int64)
        names[a_places], names[b_places] = a * 3 + a_last, b * 3 + 2 * b_last
        spelt, starts = pair.names[names], (a_starts + b_starts).tolist()
        for n in filled.tolist():
            digests[n] = hashlib.sha256(b"".join(spelt[starts[n] : starts[n + 1]])[:-1]).hexdigest()
    return {"n_a": np.diff(a_starts), "n_b": np.diff(b_starts), "n_groups": n_groups, "links": links, "digests": digests}


def _links(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The texts' linked id pairs, each packed into one number with its text in front, ascending, and how often each occurs."""
    groups = len(owner)
    sizes = np.bincount(a_group, minlength=groups) * np.bincount(b_group, minlength=groups)
    weights = None
    if (sizes > MOST_LINKS).any():
        # Long stretches without a cut repeat few ids: one row for each of them will do.
        a_group, a, a_weight = _different(a_group, a)
        b_group, b, b_weight = _different(b_group, b)
        weights = a_weight, b_weight
    b_counts = np.bincount(b_group, minlength=groups)
    b_starts = np.cumsum(b_counts) - b_counts
    repeats = b_counts[a_group]
    ends, found, first = np.cumsum(repeats), [], 0
    while first < len(a):
        # About a million links at a time, so that memory stays bounded.
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + (1 << 20), "right")))
        own = repeats[first:last]
        left = np.repeat(np.arange(first, last), own)
        right = np.repeat(b_starts[a_group[first:last]] - np.cumsum(own) + own, own) + np.arange(len(left))
        keys = ((owner[a_group[first:last]] << ID_BITS | a[first:last]) << ID_BITS)[left - first] | b[right]
        found.append(_summed(keys, None if weights is None else weights[0][left] * weights[1][right]))
        first = last
    if len(found) == 1:
        return found[0]
    keys, times = np.concatenate(found, axis=1)
    return _summed(keys, times)


def _different(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(group << ID_BITS | ids, return_counts=True)
    return keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts


def _summed(keys: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """The different keys in ascending order, each with its sum of weights (all 1 if None)."""
    if weights is None:
        return np.stack(np.unique(keys, return_counts=True))
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return np.stack((keys[new], np.add.reduceat(weights, new)))


def aligned(docs: DataFrame, byte_level: str | None = None, piece_model: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two vocabularies match in each text, one row for each row of ``docs``.

    ``byte_level`` is the file of a byte-level BPE and ``piece_model`` that of a
    SentencePiece model that adds a space in front; both encode a space and the
    text. The byte-level ids must follow the order of merges, as usual. Special tokens in a text are plain text. Columns: the id; ``n_a`` and
    ``n_b``, the numbers of tokens; ``n_groups``; ``n_links``, the pairs of
    tokens in the same group; ``n_best``, the links whose id pair is linked in
    as many documents as any pair of its first id; ``count_sum``, that number of
    documents summed over all links; ``groups_sha256``, a digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that the
    tokens of either side don't spell exactly, have zeros and an empty digest.
    Rows that share an id count as documents of their own.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    both = docs.sparkSession.sparkContext.broadcast((first, second))  # the files' size

    numbers = ("n_a", "n_b", "n_groups")
    row = docs.schema[id_column].dataType
    schema = T.StructType().add("shard", "long").add("rows", T.ArrayType(row))
    for name in numbers:
        schema.add(name, T.ArrayType(T.LongType()))
    schema.add("digests", T.ArrayType(T.StringType())).add("starts", T.ArrayType(T.IntegerType()))
    schema.add("links", T.ArrayType(T.IntegerType())).add("times", T.ArrayType(T.IntegerType()))
    schema.add("pairs", T.ArrayType(T.LongType())).add("held", T.ArrayType(T.LongType()))

    def shard(number: int, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        found = [_aligned(_pair(*both.value), part) for part in _small(texts)]
        owner, keys, times = _joined(found)
        pairs, places, held = np.unique(keys, return_inverse=True, return_counts=True)
        starts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        columns = [ids, *(np.concatenate([x[name] for x in found]) for name in numbers), pa.array([d for x in found for d in x["digests"]], pa.string())]
        columns += [starts, places.astype(np.int32), times.astype(np.int32), pairs, held]
        return pa.RecordBatch.from_arrays([pa.array([number]), *map(lists, columns)], schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made, (ids, texts) in enumerate(_pieces(batches)):
            yield shard(shard_number(made), ids, texts)

    texts = docs.select(id_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    shards = stored(texts.mapInArrow(align, schema), "aligned", file_rows=FILE_SHARDS)
    local = entries(shards, "pairs", "held")
    counts = local.groupBy("pairs").agg(F.sum("held").alias("documents"))
    best = counts.groupBy(F.shiftright("pairs", ID_BITS).alias("a")).agg(F.max("documents").alias("most"))  # at most one row per id
    known = counts.withColumn("a", F.shiftright("pairs", ID_BITS)).join(F.broadcast(best), "a")
    values = local.join(known, "pairs").select("shard", "place", "documents", (F.col("documents") == F.col("most")).alias("best"))

    def finish(shard: dict, found: dict[str, np.ndarray]) -> pa.Table:
        column = {name: shard[name].flatten() for name in shard if name != "shard"}
        starts, places, times = (column[name].to_numpy() for name in ("starts", "links", "times"))
        sums = {"n_links": times.astype(np.int64), "n_best": times * found["best"][places], "count_sum": times * found["documents"][places]} if len(places) else {}
        totals = {name: np.concatenate(([0], np.cumsum(sums.get(name, [])))).astype(np.int64) for name in ("n_links", "n_best", "count_sum")}
        return pa.table({
            id_column: column["rows"], **{name: column[name] for name in numbers},
            **{name: total[starts[1:]] - total[starts[:-1]] for name, total in totals.items()}, "groups_sha256": column["digests"],
        })

    result = T.StructType().add(id_column, row)
    for name in (*numbers, "n_links", "n_best", "count_sum"):
        result.add(name, "long")
    return with_values(shards.drop("pairs", "held"), values, finish, result.add("groups_sha256", "string"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of one shard at a time; only these become Python strings."""
    for batch in batches:
        offsets = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)))
        for first, last in chunks(offsets, PIECE_BYTES):
            yield batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first).to_pylist()


def _small(texts: list[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in runs of about ``most`` characters, which are encoded together."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def _joined(found: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of all runs: the place of their text, the id pair, and how often it occurs there."""
    firsts = np.cumsum([0, *(len(x["n_a"]) for x in found)])
    keys, times = np.concatenate([x["links"] for x in found], axis=1)
    owners = np.concatenate([(x["links"][0] >> 2 * ID_BITS) + first for x, first in zip(found, firsts)])
    return owners, keys & (1 << 2 * ID_BITS) - 1, times


def aligned_job(spark: SparkSession, root: str) -> DataFrame:
    """The two default vocabularies over every whole text of ``documents``."""
    return aligned(spark.read.parquet(f"{root}/documents.parquet"))
