"""Page text, preference formatting, text probabilities and packing on small inputs made up for the tests."""

import math
import os
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm.ctw import context_tree, places, score_texts
from shelfspark.llm.packing import Encoder, fullest, pack
from shelfspark.llm.preferences import format_preferences
from shelfspark.llm.webtext import extract_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Big &amp; small</h1><p>One
  <b>two</b><p>Three <a href="y">four</a> five six seven.<ul><li>a<li>b</ul><form>mail</form></article>
<div id="comments"><p>First!</p></div><footer>(c)</footer><script>var t="<p>x</p>"</script></body></html>"""


def test_article_without_its_surroundings(spark):
    assert main_text(PAGE) == "Big & small\nOne two\nThree four five six seven.\na\nb"
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>a<"), (4, "u", "</p></b>x")], "page_id bigint, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_text(pages).collect()} == {1: 0, 2: 0, 3: 2, 4: 1}


ARTICLE = f"<h1>Title</h1><p>{'word ' * 80}</p><p>{'more ' * 60}</p>"


@pytest.mark.parametrize("holder", ["article", "div", "main"])
@pytest.mark.parametrize("names", ["content has-sidebar", "no-sidebar", "comments-open", "social-studies", "share-price news", "plain"])
def test_names_of_wrappers_do_not_hide_the_article(names, holder):
    page = f"""<nav><a href=x>m</a></nav><form><div class="{names}"><{holder}>{ARTICLE}</{holder}></div></form>
        <div class="site-footer">foot</div><div id=comments><article class="comment-body">First!</article></div>"""
    assert main_text(page) == f"Title\n{('word ' * 80).strip()}\n{('more ' * 60).strip()}"


@pytest.mark.parametrize("part", ["<a ", "<div><b>", "<b></i>", "<p class=\"x>", "<li>", "<!-- ", "<b><hr>", "</p>"])
def test_malformed_pages_are_read_once(part):
    start = time.monotonic()
    assert main_text(part * (1_000_000 // len(part))) == "" and main_text(f"<p>text</p>{part * 1000}") in ("text", "text\n")
    assert time.monotonic() - start < 10


def test_prompt_is_the_common_prefix(spark):
    kind = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Hi?"), ("assistant", "Hello"), ("assistant", "No")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask, bad]), (3, None, None), (4, [ask], [ask]), (5, [(None, None)], [good])]
    pairs = spark.createDataFrame(rows, f"pair_id bigint, chosen {kind}, rejected {kind}")
    out = {r.pair_id: r for r in format_preferences(pairs).collect()}
    assert out[1].prompt == "<|user|>\nHi?<|end|>\n"
    assert [tuple(x) for x in out[1].chosen] == [("<|assistant|>\n", False), ("Hello<|end|>\n", True)]
    assert out[2].chosen == [] and len(out[2].rejected) == 2 and [out[i].common_turns for i in range(1, 6)] == [1, 1, 0, 1, 0]


def test_probabilities_learn_from_the_training_texts_only(docs_of, texts):
    rows = [(i, texts(i % 5, 30)) for i in range(40)] + [(40, "zqzq xkxk jvjv"), (41, None), (42, "")]
    out = {r.doc_id: r for r in score_texts(docs_of(*rows), learn=F.col("doc_id") < 30).collect()}
    counts = defaultdict(int)
    for i, text in rows[:30]:
        for word in [*text.split(), None]:
            counts[word] += 1
    size = sum(counts.values()) + len(counts) + 1
    for i, text in rows:
        tokens = [*(text or "").split(), None]
        assert math.isclose(out[i].base_score, sum(math.log10((counts.get(t, 0) + 1) / size) for t in tokens), rel_tol=1e-9)
        assert out[i].n_known == sum(t in counts for t in tokens)
    assert out[35].bits_per_byte < 3 < 8 < out[40].bits_per_byte and out[41].bits_per_byte is None


def test_context_tree_tells_all_bytes_apart_and_beats_the_words_on_new_texts(docs_of):
    numbers = (np.random.default_rng(1).integers(0, 40, (300, 1)) + np.arange(60)) % 40
    made_up = [" ".join(f"{'né' if n % 2 else 'nè'}{'([{<'[n % 4]}{n}" for n in row) for row in numbers]
    out = {r.doc_id: r for r in score_texts(docs_of(*enumerate(made_up), (300, None)), learn=F.col("doc_id") < 200).collect()}
    assert len(out) == 301 and all(math.isfinite(r.score) and r.score < 0 for r in out.values())
    assert sum(out[i].score for i in range(200, 300)) > sum(out[i].base_score for i in range(200, 300))


def test_context_tree_scores_frequent_words_near_the_word_model(docs_of):
    draw = np.random.default_rng(2)
    parts = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), n)) for n in draw.integers(1, 5, 40)]
    made_up = np.array(["".join(draw.choice(parts, n)) for n in draw.integers(1, 5, 8000)])
    often = 1 / np.arange(1, 8001)
    rows = draw.choice(made_up, (250, 200), p=often / often.sum())
    out = score_texts(docs_of(*enumerate(" ".join(r) for r in rows)), learn=F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert len(out) == 50 and sum(r.score for r in out) > 1.15 * sum(r.base_score for r in out)


def test_context_tree_gives_probabilities(spark):
    seen = places("the cat and the hat and that")
    after = [int(k) >> 8 << 8 for k in (*seen[[3, 9]], places("zzzzzz")[5])]  # two contexts of the text and one it lacks
    rows = [(int(k), 1) for k in seen] + [(k | b, 0) for k in after for b in range(256)]
    counts = spark.createDataFrame(rows, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    sums = context_tree(counts).groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum(F.pow(F.lit(10.0), "log")).alias("p"))
    found = {r.context: r.p for r in sums.collect()}
    assert all(math.isclose(found[k >> 8], 1, rel_tol=1e-9) for k in after)


def test_every_token_has_one_place(docs_of, texts):
    from tokenizers import Tokenizer

    json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    cases = [None, "", "it's\n\n we'll  go　 é ", "<|endoftext|> a<|endoftext|>", texts(0, 3000), *[texts(i, 9 + i) for i in range(60)]]
    rows = pack(docs_of(*enumerate(cases)), json, window=256).collect()
    tokenizer, sequences = Tokenizer.from_str(json), defaultdict(list)
    for r in rows:
        ids = np.array([*tokenizer.encode(cases[r.doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(places[-1]) <= 256
    assert pack(docs_of((1, "a")).limit(0), json).count() == 0


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_gives_the_tokenizers_own_ids(space):
    from tokenizers import Tokenizer

    json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    text = f"a{space * 2_000_000}b"
    assert Encoder(json)(text).tolist() == Tokenizer.from_str(json).encode(text, add_special_tokens=False).ids


def test_fullest_window():
    assert fullest({7: 2, 5: 3, 3: 1}, 20) == {5: 1, 7: 2} or sum(k * n for k, n in fullest({7: 2, 5: 3, 3: 1}, 20).items()) == 20
    assert fullest({9: 1}, 8) == {}
