"""Encoding texts to the ids of a SentencePiece vocabulary, and back.

A dynamic programme in numpy encodes many words at once. Words of equal length
advance together from left to right. At each position, hashes of the substrings
that end there are looked up among the sorted keys of the pieces, and the best
piece becomes the position's backpointer. The vocabularies meant here rank
merges of neighbouring pieces, so the best piece is the one that those merges
would leave: a piece may follow another only if no merge across their seam
comes before the merges that made them. Exactly one piece fits at a position,
and the ids equal those of the merging procedure.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invsync.llm.arrays import chunks, mix, text_bytes

SPACE = "▁"
#: Bytes of text encoded at once; a single longer text is encoded alone.
CHUNK = 2_000_000
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 300_000

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BASE = 0x9E3779B97F4A7C15
_NEVER = np.int64(1 << 40)


class Vocabulary:
    """The pieces of a model with their scores, sent to tasks as plain lists."""

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], byte_ids: list[int], unknown: int):
        self.pieces, self.byte_ids, self.unknown = pieces, byte_ids, unknown
        self.ids = {piece: n for n, piece in enumerate(pieces) if normal[n]}
        order = sorted((n for n in self.ids.values() if len(pieces[n]) > 1), key=lambda n: (-scores[n], n))
        #: When the merge that makes a piece comes; single characters are there from the start.
        self.rank = np.full(len(pieces) + 1, -1, np.int64)
        self.rank[order] = np.arange(len(order))
        self.left, self.right = np.arange(len(pieces) + 1), np.arange(len(pieces) + 1)
        made, pairs = [], {}
        for piece, n in self.ids.items():
            halves = [(self.ids[piece[:k]], self.ids[piece[k:]]) for k in range(1, len(piece)) if piece[:k] in self.ids and piece[k:] in self.ids]
            pairs.update(((a * len(self.rank) + b), int(self.rank[n])) for a, b in halves)
        for piece, n in self.ids.items():
            last = self._last_merge(piece)
            if last:
                self.left[n], self.right[n] = last
            if last is not None:
                made.append(n)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.longest = max((len(pieces[n]) for n in made), default=1)
        keys = np.array([self._key(pieces[n]) for n in made], np.uint64)
        by_key = np.argsort(keys)
        self.keys, self.key_ids = keys[by_key], np.array(made, np.int64)[by_key]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.keys >> np.uint64(44)] = True
        self.seams = np.full(1 << 20, -1, np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids, self.known_starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = [model.is_control(n) or model.is_unknown(n) or model.is_unused(n) or model.is_byte(n) for n in every]
        byte_ids = [model.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        byte_ids = byte_ids if all(model.is_byte(n) for n in byte_ids) else []
        return cls([model.id_to_piece(n) for n in every], [model.get_score(n) for n in every], [not x for x in special], byte_ids, model.unk_id())

    def _last_merge(self, piece: str) -> tuple[int, ...] | None:
        """The two pieces merged last to make this one; none for a character; None if merges never make it."""
        parts = list(piece)
        while len(parts) > 1:
            ranks = [self.rank[self.ids[a + b]] if a + b in self.ids else _NEVER for a, b in zip(parts, parts[1:])]
            best = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[best] == _NEVER:
                return None
            if len(parts) == 2:
                return self.ids.get(parts[0], -1), self.ids.get(parts[1], -1)
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return ()

    @staticmethod
    def _key(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * _BASE + ord(letter) + 1) % 2**64
        return int(mix(np.array([(value + len(piece)) % 2**64], np.uint64))[0])

    def may_follow(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether merges would leave each two neighbouring pieces apart."""
        keys = one * len(self.rank) + other
        slots = (mix(keys.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
        held = self.seams[slots]
        known = held >> 1 == keys
        result = (held & 1).astype(bool)
        if not known.all():
            new, back = np.unique(keys[~known], return_inverse=True)
            fresh = self._apart(new // len(self.rank), new % len(self.rank))
            result[~known] = fresh[back]
            self.seams[slots[~known]] = keys[~known] * 2 + fresh[back]
        return result

    def _apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces from the last one back; none across the seam may have come earlier."""
        apart = np.ones(len(one), bool)
        limit, open_rows = np.full(len(one), _NEVER), np.arange(len(one))
        while len(open_rows):
            a, b = one[open_rows], other[open_rows]
            keys = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)
            early = across < limit[open_rows]
            apart[open_rows[early]] = False
            going = ~early & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            open_rows, a, b = open_rows[going], a[going], b[going]
            undo = self.rank[a] > self.rank[b]
            limit[open_rows] = np.where(undo, self.rank[a], self.rank[b] + 1)
            one[open_rows] = np.where(undo, self.right[a], a)
            other[open_rows] = np.where(undo, b, self.left[b])
        return apart

    def _encode_equal(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word (a row of code points) and position the piece that ends there, and its length."""
        count, length = letters.shape
        unknown = len(self.pieces)
        sums = np.zeros((length + 1, count), np.uint64)
        powers = np.array([pow(_BASE, n, 2**64) for n in range(self.longest + 1)], np.uint64)
        for at in range(length):
            sums[at + 1] = sums[at] * np.uint64(_BASE) + letters[:, at] + np.uint64(1)
        last, size = np.zeros((length + 1, count), np.int64), np.zeros((length + 1, count), np.int64)
        for end in range(1, length + 1):
            last[end], size[end] = unknown, 1
            for width in range(1, min(end, self.longest) + 1):
                keys = mix(sums[end] - sums[end - width] * powers[width] + np.uint64(width))
                rows = np.flatnonzero(self.filter[keys >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
                there = self.keys[at] == keys[rows]
                rows, found = rows[there], self.key_ids[at[there]]
                if end > width and len(rows):
                    fits = self.may_follow(last[end - width][rows], found)
                    rows, found = rows[fits], found[fits]
                last[end][rows], size[end][rows] = found, width
        return last, size

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's ids start."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        owners, places, ids = [], [], []
        for length in np.unique(lengths).tolist():
            for rows in np.array_split(same := np.flatnonzero(lengths == length), 1 + len(same) * length // CHUNK):
                letters = np.frombuffer("".join([words[n] for n in rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), length).astype(np.uint64)
                last, size = self._encode_equal(letters)
                end, row = np.full(len(rows), length), np.arange(len(rows))
                while len(row):
                    piece = last[end, row]
                    plain = piece < len(self.pieces)
                    owners.append(rows[row[plain]]), places.append(end[plain] * 4), ids.append(piece[plain])
                    for word, at in zip(row[~plain], end[~plain]):
                        letter = chr(int(letters[word, at - 1])).encode()
                        spelt = [self.byte_ids[n] for n in letter] if self.byte_ids else [self.unknown]
                        owners.append(np.full(len(spelt), rows[word])), places.append(at * 4 - len(spelt) + 1 + np.arange(len(spelt))), ids.append(np.array(spelt))
                    end = end - size[end, row]
                    row, end = row[end > 0], end[end > 0]
        if not ids:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        owners, places, ids = np.concatenate(owners), np.concatenate(places), np.concatenate(ids)
        order = np.lexsort((places, owners))
        return ids[order].astype(np.int32), np.searchsorted(owners[order], np.arange(len(words) + 1))

    def remembered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words met so far, where each word's ids start, and the places of ``words`` among them."""
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [word for word in words if word not in self.known]
        if new:
            ids, starts = self.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.known_starts = np.concatenate((self.known_starts, starts[1:] + len(self.known_ids)))
            self.known_ids = np.concatenate((self.known_ids, ids))
        return self.known_ids, self.known_starts, np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; an empty or null text has none."""
        distinct, places = {}, []
        for text in texts:
            words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
            places.append(np.array([distinct.setdefault(word, len(distinct)) for word in words], np.int32))
        bounds = np.concatenate(([0], np.cumsum([len(own) for own in places]))).astype(int)
        ids, starts, at = self.remembered(list(distinct))
        places = at[np.concatenate(places)] if distinct else at
        counts = np.diff(starts)[places] if len(places) else np.zeros(0, np.int64)
        ends = np.concatenate(([0], np.cumsum(counts)))
        every = ids[np.repeat(starts[:-1][places] - ends[:-1], counts) + np.arange(ends[-1])] if len(places) else ids[:0]
        bounds = ends[bounds]
        return [every[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def decoder(self) -> Callable[[np.ndarray], str]:
        """A function from ids to their text."""
        spelt = np.array([piece.replace(SPACE, " ").encode() for piece in self.pieces], object)
        for value, n in enumerate(self.byte_ids):
            spelt[n] = bytes([value])
        return lambda ids: b"".join(spelt[ids]).decode(errors="replace")[1:]


def default_model() -> str:
    """The vocabulary file used if none is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, text_column: str = "text", model: str | None = None, restored: str | None = None) -> DataFrame:
    """``docs`` with the column ``pieces``: the ids of the text, an empty list for a null or empty one.

    The text itself is left out; ``decoded`` restores it. ``restored`` names a
    further column, which tells whether it does so exactly (empty for null). Texts are cut at
    spaces for encoding only, never shortened. The model's file is read where
    the session runs and its pieces are sent along with the tasks.
    """
    vocabulary = Vocabulary.load(model or default_model())
    kept = [name for name in docs.columns if name not in (text_column, "pieces", restored)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary.decoder() if restored else None
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for first, last in chunks(text_bytes(column)[1], CHUNK):
                # Only these texts become Python strings, which take up to four times their bytes.
                texts = column.slice(first, last - first).to_pylist()
                ids = vocabulary.encode(texts)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
                part = batch.slice(first, last - first)
                same = [pa.array([decode(x) == (text or "") for x, text in zip(ids, texts)])] if decode else []
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, *same], names=schema.names)

    schema = docs.select(*kept).schema.add("pieces", T.ArrayType(T.IntegerType()))
    if restored:
        schema.add(restored, "boolean")
    return docs.select(*kept, F.col(text_column).cast("string")).mapInArrow(encode, schema)


def decoded(pieces: DataFrame, text_column: str = "text", model: str | None = None) -> DataFrame:
    """``pieces`` with its ids turned back into ``text_column``; null ids give a null text.

    Texts come back exactly, but for the sign U+2581, which the vocabulary
    uses for a space, and nulls, which were encoded as empty.
    """
    decode = Vocabulary.load(model or default_model()).decoder()

    @F.pandas_udf("string")
    def restore(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else decode(np.asarray(x, np.int64)))

    return pieces.withColumn(text_column, restore("pieces")).drop("pieces")


def encoded_job(spark: SparkSession, root: str) -> DataFrame:
    """The ids of every whole text of ``documents``, and whether they decode to that text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encoded(docs, restored="restored").select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
