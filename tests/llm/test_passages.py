"""Repeated passages in made-up texts."""

import random

from invsync.llm import passages

SCHEMA = "doc_id long, text string, rank string, units int"


def words(seed, count, pool=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(count)]


def remaining(spark, texts):
    rows = [(n, text, "x", 1) for n, text in enumerate(texts)]
    return {row.id: row for row in passages.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_passages_inside_sentences_are_cut(spark):
    # No text has a sentence end or a line end inside or beside the shared words.
    shared = [words(n, 62) for n in range(40)]
    texts = [" ".join([*words(100 + n, 30), *shared[n % 40], *words(200 + n, 30)]) for n in range(80)]
    found = remaining(spark, texts)
    cut = 0
    for n, text in enumerate(texts):
        own = text.split()
        if n < 40:
            assert found[n].text == text and found[n].removed == []
            continue
        for span in found[n].removed:
            # Only shared words go.
            assert f" {text[span.start : span.end]} " in f" {' '.join(shared[n % 40])} "
        left = found[n].text.split()
        cut += len(own) - len(left) >= 25
        assert left[:30] == own[:30] and left[-30:] == own[-30:]
    assert cut >= 39


def test_text_without_spaces(spark):
    rng = random.Random(4)
    line = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(588))
    own = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200)) for _ in range(3)]
    found = remaining(spark, [line, f"{own[0]}\n{line}\n{own[1]}", own[2] + line, own[2][:40]])
    assert found[0].text == line
    assert found[1].text == f"{own[0]}\n{own[1]}"
    assert found[2].text.startswith(own[2]) and len(found[2].text) < 300
    assert found[3].text == own[2][:40]


def test_remaining_texts_equal_brute_force(spark):
    """Whole lines of 25 words or more stay in the first document that has them, and short ones everywhere."""
    rng = random.Random(8)
    pool = [" ".join(words(n, rng.choice([6, 30, 45]))) for n in range(60)]
    fresh = iter(range(1000, 9000))
    documents = [[line for _ in range(6) for line in (rng.choice(pool), " ".join(words(next(fresh), 12)))] for _ in range(40)]
    found = remaining(spark, ["\n".join(lines) for lines in documents])
    seen = set()
    for n, lines in enumerate(documents):
        kept = []
        for line in lines:
            if line not in seen or len(line.split()) < 25:
                kept.append(line)
            seen.add(line)
        assert found[n].text.strip() == "\n".join(kept)


def test_very_long_and_repeated_rows(spark):
    long = " ".join(words(1, 200_000, 10**9))
    rows = [(1, long, "x", 1), (1, long, "x", 1), (2, f"own start {long}", "x", 1), (None, long, "x", 1), (3, None, None, None), (4, "", None, None)]
    found = passages.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted((row.id or 0, len((row.text or "").split())) for row in found)
    assert texts[0] == (0, 0) and texts[1:3] == [(1, 200_000)] * 2 and texts[3][1] < 20 and texts[4:] == [(3, 0), (4, 0)]
