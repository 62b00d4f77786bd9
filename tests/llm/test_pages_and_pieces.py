"""Main texts of made-up pages, and piece ids against the reference encoder."""

import os

import numpy as np
import pytest

from invsync.llm import block_labels, main_text, pieces


def test_main_text_of_unseen_pages():
    rng = np.random.default_rng(12345)
    made_up = [block_labels.made_up_page(rng) for _ in range(300)]
    found = main_text.main_texts([page for page, _ in made_up], block_labels.fitted_labeller())
    assert np.mean([text == main for text, (_, main) in zip(found, made_up)]) > 0.85


def test_blocks():
    page = "<title>T</title><script>var a='<p>no</p>'</script><p>A &amp;\n <b>b</b><br>c<p>d<!-- x --> e</p><div title='>'>f</div><p"
    assert [text for text, *_ in main_text.page_blocks(page)] == ["A & b c", "d e", "f", "<p"]


def test_deep_and_unclosed_pages_take_linear_time():
    import time

    def seconds(page):
        start = time.process_time()
        main_text.page_blocks(page)
        return time.process_time() - start

    for part in ("<div>a ", "<div ", "<b <i \"", "</x><div>a", "<p class=a>b</div>"):
        assert seconds(part * 50_000) < 10


def test_one_long_page_among_short_ones():
    sizes = []

    class Watched(block_labels.Labeller):
        def _states(self, pages):
            sizes.append(len(pages) * max(map(len, pages)))
            return super()._states(pages)

    pages = [np.zeros((n, block_labels.SIZE), np.float32) for n in [4000] + [3] * 63]
    assert [len(x) for x in Watched().chances(pages)] == [len(x) for x in pages]
    assert max(sizes) <= block_labels.PADDED


def test_extracted(spark):
    page = "<body><nav><a href=x>Menu</a></nav><article><h1>Title of it.</h1><p>First words here, and more of them.</p></article><footer>Foot</footer></body>"
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (3, "u", "<p>" * 5000)], "page_id long, url string, html string")
    found = main_text.extracted(pages).orderBy("page_id").collect()
    assert [row.text for row in found] == ["Title of it.\n\nFirst words here, and more of them.", "", "", ""]
    assert found[0].n_chars == len(found[0].text)


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return pieces.default_model()


def test_ids_equal_the_reference_encoder(model):
    import sentencepiece

    rng = np.random.default_rng(4)
    letters = np.array(list("abcdeéthnr  .,\n漢字😀0123"))
    texts = ["", " ", "  two  spaces ", "a\n\nb\tc", "x" * 3000, "<s> </s>", "    def f(x):\n        return x"]
    texts += ["".join(rng.choice(letters, 400)) for _ in range(200)]
    vocabulary = pieces.Vocabulary.load(model)
    reference = sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)
    ids = vocabulary.encode(texts)
    assert [x.tolist() for x in ids] == reference
    decode = vocabulary.decoder()
    assert [decode(x) for x in ids] == texts


def test_repeated_words_take_little_memory():
    import tracemalloc

    vocabulary = pieces.Vocabulary(["<unk>", "▁", "a", "b", "▁a"], [0.0, -4.0, -2.0, -3.0, -1.0], [False, True, True, True, True], [], 0)
    texts = ["ab a " * 20_000] * 20
    vocabulary.encode(texts[:1])
    tracemalloc.start()
    ids = vocabulary.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(x.tolist() == [4, 3, 4] * 20_000 + [1] for x in ids)
    assert peak < 80 * sum(len(text.split()) for text in texts)


def test_round_trip_on_tables(spark, model):
    texts = ["Hello there", "é 漢", "", None, "Hello there"]
    docs = spark.createDataFrame([(n, text, "kept") for n, text in enumerate(texts)], "doc_id long, text string, pieces string")
    found = pieces.decoded(pieces.encoded(docs)).orderBy("doc_id").collect()
    assert [row.text for row in found] == ["Hello there", "é 漢", "", "", "Hello there"]
    assert pieces.encoded(docs.limit(0)).count() == 0


def test_all_words_of_a_long_block_count():
    hashed = slice(block_labels.PATH_SIZE, block_labels.PATH_SIZE + block_labels.WORD_SIZE)
    long = block_labels.block_vector([3], ["one"] * 200 + ["two"] * 600, 0.0)[hashed]
    assert sorted(long[long > 0].tolist()) == [0.25, 0.75]
