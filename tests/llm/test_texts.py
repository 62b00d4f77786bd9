"""Text operators on small made-up rows, among them null, empty, repeated and very long texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from invsync.llm import minhash, mixing, passages, personal_data, quality
from invsync.llm.boosting import AdditiveModel

SCHEMA = "doc_id long, text string, lang string, source string, extra string"


def words(seed, count, pool=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(count)]


def docs_of(spark, texts):
    rows = [(n, text, "en", None if n % 5 == 0 else f"s{n % 3}", "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    texts = [None, "", "  \n ", "one two", "ONE  two", "a b c d e f"]
    for group in range(12):
        origin = words(group, 60 + 40 * group)
        texts.append(" ".join(origin))
        for copy in range(6):
            edited = list(origin)
            for place in random.Random(copy).sample(range(len(edited)), copy):
                edited[place] = "changed"
            texts.append(" ".join(edited))
    texts.append(" ".join(words(99, 60_000)))
    docs = docs_of(spark, texts)
    docs = docs.unionByName(docs.limit(10)).unionByName(spark.createDataFrame([(None, "no id", None, None, None)], SCHEMA))

    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    roots = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and roots[a] != roots[b]:
                    roots[a] = roots[b] = min(roots[a], roots[b])
                    changed = True

    found = minhash.near_duplicates(docs, similarity=percent / 100).collect()
    named = {row.id: row for row in found if row.id is not None}
    assert len(found) == len(texts) + 1
    assert {n: row.component for n, row in named.items()} == dict(enumerate(roots))
    assert {n: row.n_shingles for n, row in named.items()} == {n: len(s) for n, s in enumerate(sets)}
    kept = minhash.without_near_duplicates(docs, similarity=percent / 100)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(roots))
    assert kept.filter("doc_id IS NULL").count() == 1
    if percent == 80:  # the default
        assert minhash.without_near_duplicates(docs).count() == kept.count()


def test_repeated_passages_stay_once(spark):
    passage, own = " ".join(words(1, 40)) + ".", [" ".join(words(10 + n, 30)) + "." for n in range(4)]
    short = "Licensed to all."
    texts = [f"{own[0]}\n{passage}\n{short}", f"{own[1]} {passage} {own[2]}", f"{short}\n{own[3]}", passage, None, ""]
    found = {row.id: row for row in passages.without_repeated_passages(docs_of(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2]
    assert passage not in found[1].text and own[1] in found[1].text and own[2] in found[1].text
    (cut,) = found[1].removed
    assert texts[1][cut.start : cut.end] == passage
    assert found[3].text == "" and found[4].text is None and found[5].text == ""


def test_plain_personal_data(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    cases = {
        "a@b.com_x@y.org": "email:0:7,email:7:15",
        "1.2.3.4.5 999.1.1.1 255.255.255.255": "ip:0:7,ip:20:35",
        "é 4111 1111 1111 1111, 4111 1111 1111 1112": "card:2:21",
        "x +49 30 1234567.": "phone:2:16",
        "1 " * 20_000: "",
        "9" * 50_000: "",
    }
    docs = docs_of(spark, [*cases, None, ""])
    found = personal_data.with_personal_data(docs).orderBy("doc_id").select(personal_data._listed("plain").alias("plain"), "extra").collect()
    assert [row.plain for row in found] == [*cases.values(), "", ""]
    texts = [row.text for row in personal_data.masked(docs).orderBy("doc_id").collect()]
    assert texts[0] == "[email][email]" and texts[2].startswith("é [card], 4111") and texts[6:] == [None, ""]


def test_proposals_need_their_context(spark):
    # Made-up phone numbers and dates.
    docs = docs_of(spark, ["tel (555) 123-4567 or", "order 12.11.2020 of", "see page 17 203"])
    kinds = [[x.kind for x in row.spans] for row in personal_data.with_personal_data(docs).orderBy("doc_id").collect()]
    assert kinds == [["phone"], [], []]


def test_fitted_weights_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "en", "x", 100), ("a", "fr", "y", 300), ("b", "en", "y", 50), ("b", "fr", "x", 50)], "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"x": 0.5, "y": 0.5}}
    rows = [(part, value, share) for part, target in targets.items() for value, share in target.items()]
    found = mixing.raked(cells, spark.createDataFrame(rows, "part string, value string, share double"), tolerance=1e-6).collect()
    for part, target in targets.items():
        for value, share in target.items():
            assert sum(row.tokens * row.weight for row in found if row[part] == value) / 500 == pytest.approx(share, abs=1e-4)


def test_every_source_has_its_share(spark):
    # 5,000 small sources and a large one, in three languages.
    rows = [(n, " ".join(words(n, 20)), ("en", "de", None)[n % 3], "large" if n % 2 else f"s{n}", "x") for n in range(10_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "topic")
    found = mixing.mixed(docs)
    assert found.columns == [*docs.columns, "mix"]
    found = found.select("mix.*").toPandas()
    assert len(found) == 10_000 and found["source"].nunique() == 5001
    # In proportion to the weights, so the tokens drawn have the fitted shares.
    assert (found["probability"] / found["weight"]).std() < 1e-9 and found["probability"].max() <= 1
    drawn = found[found["drawn"]]
    for part in mixing.PARTS:
        wanted = (found["tokens"] * found["weight"]).groupby(found[part]).sum() / found["tokens"].sum()
        got = drawn.groupby(part)["tokens"].sum() / drawn["tokens"].sum()
        assert wanted.sub(got, fill_value=0).abs().max() < 0.02
    assert found.loc[found["source"] == "large", "weight"].mean() < found.loc[found["source"] != "large", "weight"].mean()


def test_quality_on_texts_kept_from_fitting(spark):
    rng = random.Random(3)
    texts = [" ".join(words(n, rng.randrange(5, 80))) if n % 2 else " ".join([f"w{n}"] * rng.randrange(8, 80)) for n in range(600)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = quality.scored_quality(docs, quality.fitted_quality(docs, labels)).orderBy("doc_id").collect()
    assert len(scores) == 602 and all(0 <= row.quality_score <= 1 for row in scores)
    right = [(row.quality_score >= quality.GOOD) == row.doc_id % 2 for row in scores[400:600]]
    assert sum(right) >= 190
    unlabelled = quality.fitted_quality(docs, labels.limit(0))
    assert {row.quality_score for row in quality.scored_quality(docs.limit(3), unlabelled).collect()} == {0.5}


def test_quality_beside_columns_of_the_same_names(spark):
    docs = docs_of(spark, ["one two three"] * 20).selectExpr("*", "1 AS quality", "2 AS labelled", "3 AS features")
    model = quality.fitted_quality(docs, spark.createDataFrame([(n, n % 2) for n in range(20)], "doc_id long, quality int"))
    assert quality.scored_quality(docs, model).columns == [*docs.columns, "quality_score"]


def test_pairs_of_flags_are_told_apart():
    flags = np.random.default_rng(1).integers(0, 2, (2000, 3)).astype(float)
    one_of_two = (flags[:, 0] != flags[:, 1]).astype(float)
    scores = AdditiveModel(flags[:1000], one_of_two[:1000]).scores(flags[1000:])
    assert ((scores > 0.5) == one_of_two[1000:]).all()


def test_personal_data_that_plain_patterns_miss(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    texts = ["at 2001:db8:0:1:1:1:1:1 now", "card 4111.1111.1111.1111 ok", "card 4111.1111.1111.1112 ok", "call 0049 30 1234567 today", "at 10:20:30 o'clock"]
    found = personal_data.with_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [[x.kind for x in row.spans] for row in found] == [["ip"], ["card"], [], ["phone"], []]
    assert all(row.plain == [] for row in found)
