"""Toxicity, filter interactions and token alignment on small made-up rows, against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from invsync.llm import alignment, filter_audit, toxicity

SCHEMA = "doc_id long, text string, source string, rows string, n_words long, quality int"


def docs_of(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, None if n % 4 == 3 else f"s{n % 2}", "x", 1, 0) for n, text in enumerate(texts)], SCHEMA)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "Same words here", "Same words here", "Same words here", "a|b", "LOUD " * 60, "tab\tand\x0bvertical stay " * 20]
    texts += [" ".join(f"w{rng.randrange(40 + 40 * n)}" for _ in range(45 + 4 * n)) for n in range(10)]
    return texts + [" ".join(f"long{n % 30_000}" for n in range(60_000)), "x" * 100_000]


def test_filter_interactions_equal_brute_force(spark):
    texts = made_up_texts()
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(n, n % 2, n % 3 and 1) for n in range(0, 40, 2)] + [(4, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good = {n for n in range(0, 40, 2) if n % 2}
    toxic = {n for n in range(0, 40, 2) if n % 3} | {4}

    failures, seen = {}, set()
    for n, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        rules = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), text in seen]
        failures[n] = {name for name, failed in zip("ABCDE", rules) if failed}
        seen.add(text)
    parts = defaultdict(list)
    for n in failures:
        parts["" if n % 4 == 3 else f"s{n % 2}"].append(n)
    expected, shares = {}, Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order):
                failing = {n for n in members if name in failures[n]}
                removed = failing & left
                left -= removed
                shares[part, name] += len(removed)
                alone = sum(failures[n] == {name} for n in members)
                expected[part, "".join(order), step + 1] = (len(left), len(removed), len(failing - removed), alone, len(removed & good), len(removed & toxic))
    rows = filter_audit.filter_interactions(docs, labels).collect()
    assert len(rows) == len(expected) == 600 * len(parts)
    for row in rows:
        own = expected[row.part, row.filter_order, row.step]
        assert tuple(row)[3:] == (*own, shares[row.part, row.filter_order[row.step - 1]])


def test_word_matrix_restores_the_counts(spark):
    texts = made_up_texts()
    matrix, dictionary = filter_audit.word_matrix(docs_of(spark, texts), "doc_id")
    words = {row.number: bytes(row.word).decode() for row in dictionary.collect()}
    assert len(set(words.values())) == len(words)
    found = {}
    for shard in matrix.collect():
        for row, first, last in zip(shard.rows, shard.starts, shard.starts[1:]):
            found[row] = {words[number]: count for number, count in zip(shard.words[first:last], shard.counts[first:last])}
    assert found == {n: dict(Counter(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for n, text in enumerate(texts)}


def test_tokens_align_as_by_brute_force(spark):
    texts = made_up_texts() + ["Zürich — naïve “quotes” 東京タワー 🙂🙂", "<|endoftext|> <s>", "under▁score", "  two  spaces ", "\r\n\r\n", "don't DON'T", "long run " + "ab" * 3000]
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as one, open(f"{folder}/piece_bpe_32k.model", "rb") as other:
        pair = alignment.Pair(one.read(), other.read())
    import tokenizers

    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    digests, links = {}, {}
    for n, text in enumerate(text or "" for text in texts):
        a, b = plain.encode(" " + text, add_special_tokens=False).ids, pair.second.encode(text)
        spelt = [b"".join(table[ids]) for table, ids in ((pair.first_bytes, a), (pair.second_bytes, b))]
        digests[n], links[n] = (0, 0, 0, ""), Counter()
        if not text or spelt != [(" " + text).encode()] * 2:
            continue
        ends = [np.cumsum([len(table[x]) for x in ids]).tolist() for table, ids in ((pair.first_bytes, a), (pair.second_bytes, b))]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            group = [[x for x, end in zip(ids, own) if start < end <= cut] for ids, own in zip((a, b), ends)] if len(a) < 5000 else None
            if group is None:
                break
            groups.append(group)
            links[n].update((x, y) for x in group[0] for y in group[1])
            start = cut
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digests[n] = (len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest()) if groups else None
    small = [n for n in digests if digests[n] is not None]
    docs = docs_of(spark, texts).filter(f"doc_id IN ({','.join(map(str, small))})")
    held = Counter(key for n in small for key in links[n])
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    rows = {row.doc_id: row for row in alignment.aligned(docs).collect()}
    assert sorted(rows) == small and sum(digests[n][0] == 0 for n in small) >= 3
    for n, row in rows.items():
        assert (row.n_a, row.n_b, row.n_groups, row.groups_sha256) == digests[n]
        assert row.n_links == sum(links[n].values())
        assert row.n_best == sum(count for key, count in links[n].items() if held[key] == most[key[0]])
        assert row.count_sum == sum(count * held[key] for key, count in links[n].items())
    assert alignment.aligned(docs_of(spark, texts)).count() == len(texts)


def test_texts_are_aligned_in_small_pieces():
    texts = ["é" * 500_000] * 9 + ["", "x" * 5_000_000, "last"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    pieces = [(ids.to_pylist(), part) for ids, part in alignment._pieces(iter([batch]))]
    assert [n for ids, _ in pieces for n in ids] == list(range(len(texts))) and [text for _, part in pieces for text in part] == texts
    assert all(len(part) == 1 or sum(len(text.encode()) for text in part) <= 1 << 22 for _, part in pieces)


def test_common_ends_and_long_stretches():
    rng = np.random.default_rng(3)
    for _ in range(200):
        first, second = (np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), 60)) for _ in range(2))
        found = alignment.common_ends(first, second, np.array([len(first) - 1]))
        assert found.tolist() == np.isin(first, second).tolist()
    # One group of 300 by 300 tokens, more links than are expanded as they are.
    a, b = rng.integers(0, 5, 300), rng.integers(0, 5, 300)
    zeros = np.zeros(300, np.int64)
    keys, times = alignment._links(a, b, zeros, zeros, np.array([0]))
    assert dict(zip(keys.tolist(), times.tolist())) == Counter(int(x) << alignment.ID_BITS | int(y) for x in a for y in b)


def greatest_stretches(scores, first=0):
    """By definition: the stretch with the greatest sum, and those of what is left on both sides."""
    total = np.concatenate(([0], np.cumsum(scores)))
    sums = [(total[b] - total[a], a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(sums, default=(0, 0, 0), key=lambda x: x[0])
    if best[0] <= 0:
        return []
    _, a, b = best
    return greatest_stretches(scores[:a], first) + [(first + a, first + b)] + greatest_stretches(scores[b:], first + b)


def test_passages_equal_their_definition():
    rng = np.random.default_rng(4)
    for _ in range(200):
        scores = rng.normal(-0.3, 1, rng.integers(0, 15))
        assert [(a, b) for a, b, _ in toxicity.passages(scores)] == greatest_stretches(scores)


@pytest.fixture(scope="module")
def insults():
    """Texts of made-up words; every fifth has made-up insults, all forms of the same stem."""
    rng = random.Random(8)
    texts, toxic = [], []
    for n in range(600):
        words = [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('klmnprst')}{rng.choice('aeiou')}" for _ in range(60)]
        if n % 5 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = "vilest" + rng.choice("abcdefghijklm")
        texts.append(" ".join(words))
        toxic.append(int(n % 5 == 0))
    return texts, toxic


def test_toxicity_on_held_out_texts(spark, insults):
    texts, toxic = insults
    docs = docs_of(spark, texts + [None, "", "é " * 20 + "vilestq!", "word " * 50_000]).withColumnRenamed("rows", "is_toxic").withColumnRenamed("n_words", "toxicity")
    labels = spark.createDataFrame([(n, x) for n, x in enumerate(toxic) if n < 400] + [(1, None), (None, 1), (2, 7)], "doc_id long, toxic int")
    model = toxicity.fitted_toxicity(docs, labels)
    rows = {row.doc_id: row for row in toxicity.scored_toxicity(docs, model).collect()}
    assert len(rows) == 604 and all(0 <= row.toxicity <= 1 for row in rows.values())
    assert sum((rows[n].toxicity >= toxicity.TOXIC) == toxic[n] for n in range(400, 600)) >= 194
    assert rows[600].toxicity == rows[601].toxicity < toxicity.TOXIC and rows[603].toxicity < toxicity.TOXIC
    unseen = rows[602]
    assert unseen.toxicity >= toxicity.TOXIC and [(p.start, p.end) for p in unseen.toxic_passages] == [(40, 47)]


def test_toxicity_learns_from_labelled_texts_without_words(spark, insults):
    texts, toxic = insults
    docs = docs_of(spark, texts[:200] + [None, "", "12 + 34", "..."])
    labels = spark.createDataFrame([(n, x) for n, x in enumerate(toxic[:200] + [0, 1, 0, 1])], "doc_id long, toxic int")
    rows = {row.doc_id: row.toxicity for row in toxicity.scored_toxicity(docs, toxicity.fitted_toxicity(docs, labels)).collect()}
    assert len(rows) == 204 and len({rows[n] for n in range(200, 204)}) == 1 and rows[200] < toxicity.TOXIC


def test_toxicity_without_labels_and_empty_tables(spark):
    docs, labels = docs_of(spark, ["some text", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fitted_toxicity(docs, labels)
    assert [row.toxicity for row in toxicity.scored_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.scored_toxicity(docs.limit(0), model).count() == 0
    assert alignment.aligned(docs.limit(0)).count() == 0
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
