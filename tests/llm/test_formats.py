"""Tokens, conversations, archives and vectors: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from opstally.llm import byte_bpe
from opstally.llm.chat_format import format_conversations, read_windows
from opstally.llm.token_counts import count_tokens
from opstally.llm.vector_search import nearest_neighbours
from opstally.llm.warc import read_archives, write_archives

# invented texts: control strings, odd white space, scripts and a very long word
TEXTS = ["Hello  world's 12345", None, "", "\n\n \t", "<|endoftext|> ok", "ÀÉ ß Σ日本語 👍🏽", "ab" * 900, "don't " * 300]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_tiktoken_and_decodes(spark, tokenizer_dir):
    import tiktoken
    ranks = open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb").read()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines())})
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    apart = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks)
    for row in apart.unionByName(byte_bpe.encode(df, ranks, decoded=True)).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_equal_the_library(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in count_tokens(df, open(path, encoding="utf-8").read(), limit=100).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.over_limit) == (len(text.encode()), row.n_tokens > 100)


def test_conversations_read_back_from_small_windows(spark):
    # invented turns; some look like the template's own markup
    rows = [(1, 0, "system", "rules"), *((1, i, ("user", "assistant")[i % 2 == 0], f"</turn>\n&lt; {i} " * (i % 5))
                                         for i in range(1, 40)),
            (2, 0, "assistant", "x" * 900), (2, 0, "assistant", "x" * 900), (2, None, None, None), (None, 1, "user", "?")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(df, budget=120, history=30).cache()
    assert windows.where("conv_id = 1").agg(F.max("tokens")).first()[0] <= 120
    assert windows.where("conv_id = 1 AND window > 1 AND NOT startswith(text, '<turn>system')").isEmpty()
    got = {r.conv_id: r for r in read_windows(windows).collect()}
    assert set(got) == {1, 2, None}
    for conv in got:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        assert [tuple(t) for t in got[conv].turns] == [(r[2] or "", r[3] or "") for r in turns]
        assert got[conv].loss_text == "".join(r[3] for r in turns if r[2] == "assistant")


def test_long_conversations_fill_their_windows(spark):
    # made-up turns of 9 to 79 tokens
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * (4 + 7 * i % 57)) for i in range(400)]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    tokens = [r.tokens for r in windows.orderBy("window").collect()]
    assert max(tokens) <= 2048 and len(tokens) > 5
    assert sum(tokens[:-1]) / len(tokens[:-1]) >= 0.8 * 2048


def test_a_repeated_page_id_keeps_both_payloads(spark, tmp_path):
    one, two = "<p>one</p>" * 200, "<p>two</p>" * 200
    pages = spark.createDataFrame([(1, "a", one), (1, "b", two), (2, "c", one)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "pages"))
    got = {(r.url, r.record_type, r.payload and bytes(r.payload).decode()) for r in
           read_archives(spark, str(tmp_path / "pages")).collect()}
    assert got == {("a", "revisit", None), ("b", "response", two), ("c", "response", one)}


def test_archives_read_back_and_refer_to_the_last_copy(spark, tmp_path):
    big = "<p>é</p>" * 200
    rows = [(i, f"http://a.example/{i} x\r\n", big if i % 3 == 0 else "small") for i in range(30)]
    rows += [(31, None, None), (None, "http://b.example/", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("one", "two"):
        write_archives(pages, str(tmp_path / name), shard_bytes=10_000, file_bytes=300)
    files = sorted(p.name for p in (tmp_path / "one").glob("*.warc.gz"))
    assert len(files) > 5
    assert all((tmp_path / "one" / f).read_bytes() == (tmp_path / "two" / f).read_bytes() for f in files)
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "one")).collect()}
    assert set(got) == {r[0] for r in rows}
    for page_id, _, html in rows:
        payload, copy = (html or "").encode(), html == big and page_id not in (27, None)
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 27) if copy else ("response", None))
        assert row.payload is None if copy else bytes(row.payload) == payload


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    random = np.random.default_rng(1)
    x = random.normal(size=(600, 16)).astype("float32")
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1050, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    x = x.astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        score = unit @ unit[query]
        score[query] = -9
        found = sorted(got.pop(query))
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
        assert all(abs(score[i] - s) < 1e-12 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(np.argsort(-score)[:5].tolist()))
    assert not got and hits >= 0.9 * 60
    few = nearest_neighbours(df.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert nearest_neighbours(df.where("vec_id = 1000"), F.lit(True)).count() == 0
