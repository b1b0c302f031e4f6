"""Encoding, counting, language, secrets, page text and search, against other libraries or direct computations."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerflow.llm import byte_bpe, language_id, page_text, secret_scan, top_k, unigram_count

ODD = "ab' sS\n\t \x1c\x85\xa0　é中½Ⅷ²٣_!?'ll're1２😀ʼ▁<0x>"


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(1)
    texts = ["".join(draw.choices(ODD, k=draw.randint(0, 30))) for _ in range(n)]
    return [None, "", " ", "word " * 30_000, "x" * 5_000, *texts]


def test_byte_bpe_equals_tiktoken_and_round_trips(documents):
    bpe = byte_bpe.default_bpe()
    ranks = dict(zip(bpe.table.tokens, bpe.table.ids))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts(400)
    rows = byte_bpe.encode_digests(documents(list(enumerate(texts))), bpe).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.array(other.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_encoded_texts_decode_again_and_long_words_are_not_kept(documents):
    bpe = byte_bpe.default_bpe()
    # Made-up words: many different ones, and one of a million letters.
    texts = [*odd_texts(50), " ".join(f"w{i}q{i * 7}" for i in range(150_000)), "q" * 1_000_000]
    encoded = byte_bpe.encode_texts(documents(list(enumerate(texts))), bpe)
    decoded = byte_bpe.decode_texts(encoded, bpe).collect()
    assert {row["doc_id"]: bytes(row["bytes"]).decode() for row in decoded} == {i: t or "" for i, t in enumerate(texts)}
    for text in texts:
        bpe.encode(text or "")
    kept = byte_bpe.process_state(bpe).encoded
    assert 0 < len(kept) <= byte_bpe.REMEMBERED and max(map(len, kept)) <= byte_bpe.LONGEST_REMEMBERED


def test_perfect_hash_finds_every_token_and_nothing_else():
    table = byte_bpe.default_bpe().table
    assert all(table.get(token) == rank for token, rank in zip(table.tokens, table.ids))
    assert len(table.tokens) == table.size and table.get(b"no such token") is None


def test_token_counts_equal_a_unigram_tokenizer(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], unigram_count.PIECES_FILE)
    vocabulary = unigram_count.UnigramVocabulary.from_file(path)
    other = Tokenizer(models.Unigram(list(vocabulary.pieces), 0, True))
    other.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = odd_texts(400)
    rows = unigram_count.count_tokens(documents(list(enumerate(texts))), vocabulary).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(other.encode(text, add_special_tokens=False).ids), repr(text)


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = language_id.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = rows.agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n


def test_language_of_texts_without_letters(documents):
    rows = [(1, None), (2, ""), (3, "12 !? 34"), (4, "a"), (5, "the " * 400_000), *((i, "the house of the man") for i in range(6, 30))]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict_languages(documents(rows)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == found[5][0] == "en" and all(0 <= score <= 1 for _, score in found.values())
    unlabelled = documents([(1, "text", None, None)])
    assert [r["lang_pred"] for r in language_id.predict_languages(unlabelled).collect()] == ["und"]


def test_secrets_by_pattern_and_by_structure(documents):
    # All credentials here are made up for the test.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': '1'})}.c2ln"
    der = bytes([0x30, 0x3C, 0x02, 0x01, 0x00, 0x04, 0x37]) + bytes(range(0x37))
    encoded = base64.b64encode(der).decode()
    texts = {
        1: 'é PassWord = "abc123" api-key: token:ab',
        2: f"see {token} and eyJhbGciOiJ9.e30.x",
        3: f"key {encoded} not {encoded[:-8]}AAAA",
        4: f"-----BEGIN PRIVATE KEY-----\n{encoded}\n-----END PRIVATE KEY-----",
        5: "AKIA" + "A" * 16 + " AKIASHORT " + "0f" * 12 + " " + "0f" * 11,
        6: None,
    }
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(documents(list(texts.items()))).collect()}
    assert found[1]["spans"] == "assign:2:20"
    assert found[2]["spans"] == f"signed_token:4:{4 + len(token)}"
    assert found[3]["spans"] == f"encoded_key:4:{4 + len(encoded)}"
    assert found[4]["spans"].startswith("private_key:0:")
    assert (found[5]["n_assign"], found[5]["n_access"], found[5]["n_hex"]) == (0, 1, 1)
    assert found[5]["base_sha256"] == hashlib.sha256(b"access:0:20,hex:31:55").hexdigest()
    assert found[6]["spans"] == "" and found[6]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_private_keys_as_they_are_stored(documents):
    # All keys here are made up for the test.
    field = lambda data: len(data).to_bytes(4, "big") + data
    public = field(b"ssh-ed25519") + field(bytes(32))
    private = b"\1\2\3\4" * 2 + public + bytes(80)
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(public) + field(private)
    der = base64.b64encode(bytes([0x30, 0x3C, 0x02, 0x01, 0x00, 0x04, 0x37]) + bytes(range(0x37))).decode()
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0A" * 16 + "\n\n"
    armoured = lambda kind, body: f"-----BEGIN {kind}PRIVATE KEY-----\n{body}\n-----END {kind}PRIVATE KEY-----"
    texts = [
        f"PRIVATE_KEY={der}",
        armoured("OPENSSH ", base64.encodebytes(openssh).decode()),
        armoured("RSA ", headers + base64.encodebytes(bytes(range(160))).decode()),
        armoured("", der).replace("\n", "\\n"),
        armoured("OPENSSH ", base64.encodebytes(openssh[:-1]).decode()),
        armoured("RSA ", headers + base64.encodebytes(bytes(range(159))).decode()),
    ]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(documents(list(enumerate(texts)))).collect()}
    assert found[0] == f"encoded_key:12:{len(texts[0])}"
    assert [found[i].split(",")[0] for i in (1, 2, 3)] == [f"private_key:0:{len(texts[i])}" for i in (1, 2, 3)]
    assert "private_key" not in found[4] + found[5]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav>Menu</nav>
<article><h1>News &amp; more</h1><p>One  <b>bo</b>ld<p>Two<br>lines<aside>Ad</aside><div class="comments">Reader</div></article>
<footer>Foot</footer></body>"""


def test_main_text_of_marked_and_plain_pages(spark):
    plain = "<div id=top>Always here</div><div id=text><p>{0} first</p><p>{0} second</p></div><div>Terms apply</div>"
    rows = [
        (1, "https://a.example/1", PAGE),
        (2, "https://a.example/2", PAGE[: PAGE.index("<aside>")]),
        (3, None, None),
        (4, "not a url", ""),
        (5, "https://deep.example/", "<div>" * 3000 + "deep" + "<p>" * 3000),
        *((10 + i, f"https://plain.example/{i}", plain.format(f"Story {i}")) for i in range(5)),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("_host", F.lit("x"))
    found = {r["page_id"]: r for r in page_text.extract_text(pages).collect()}
    assert found[1]["text"] == found[2]["text"] == "News & more One bold Two lines"
    assert found[3]["text"] == found[4]["text"] == "" and found[3]["n_chars"] == 0
    assert found[5]["text"] == "deep"
    assert [found[10 + i]["text"] for i in range(5)] == [f"Story {i} first Story {i} second" for i in range(5)]


def texts_of(spark, rows: list[tuple]) -> dict[int, str]:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}


def test_names_alone_never_remove_an_article(spark):
    rows = [
        (1, None, '<body class="has-sidebar"><article class="post no-comments"><h1>One</h1><p>Two</article>'),
        (2, None, '<main><h2 id="related-work">Related work</h2><section id="search"><p>Search trees</section></main>'),
        (3, None, '<div class="widget page"><h1>One</h1><p>Two</div>'),
        *((10 + i, f"https://n.example/{i}", f"<main><p>Text {i}<div class=comments>Reader {i}</div></main>") for i in range(5)),
        (20, "https://n.example/20", "<main><p>Text 20<div class=search>Trees</div></main>"),
    ]
    found = texts_of(spark, rows)
    assert (found[1], found[2], found[3]) == ("One Two", "Related work Search trees", "One Two")
    assert [found[10 + i] for i in range(5)] == [f"Text {i}" for i in range(5)]
    assert found[20] == "Text 20 Trees"


def test_templates_are_counted_over_all_pages_of_a_layout(spark):
    layouts = [
        "<div class=a><div>Menu A</div><div><h2>{0}</h2><p>Story {1}</div></div>",
        "<section class=b><div>Menu B</div><p>Story {1}</section>",
        "<div class=c><p>Menu C</p><div><p>Story {1}</div></div>",
    ]
    rows = [
        (i, f"https://l.example/{i}", layouts[i % 3].format("Shared" if i % 2 else f"Own {i}", i)) for i in range(30)
    ]
    rows += [(100 + i, f"https://l.example/copy{i}", rows[0][2]) for i in range(40)]
    found = texts_of(spark, rows)
    for i in range(30):
        heading = ("Shared " if i % 2 else f"Own {i} ") if i % 3 == 0 else ""
        assert found[i] == f"{heading}Story {i}"
    assert all(found[100 + i] == found[0] for i in range(40))


def test_template_inside_a_marked_article_goes(spark):
    page = "<main><div class=x1>Send this to a friend</div><h1>Title {0}</h1><p>Story {0}<p>All rights kept</main>"
    found = texts_of(spark, [(i, f"https://m.example/{i}", page.format(i)) for i in range(6)])
    assert found == {i: f"Title {i} Story {i}" for i in range(6)}


def test_deeply_nested_elements_close_only_themselves(spark):
    deep = "<div>" * 75 + "<script>code()</script><nav>Menu</nav>in" + "</div>" * 75
    found = texts_of(spark, [(1, None, f"<div><article><p>Before{deep}<p>After</article></div>")])
    assert found[1] == "Before in After"


def test_search_equals_sorting_all_products(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 9))
    vectors[50:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [None] * 9), (1200, [float("nan")] * 9), (1300, [float("inf")] * 9), (None, [1.0] * 9)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("size", F.lit(1))
    whole = df.select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    found = top_k.search(whole, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    numbers = np.floor(vectors * 1024).astype(int)
    expected = []
    for query in range(0, 600, 100):
        scores = numbers @ numbers[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(row) for row in found] == expected
    few = top_k.search(whole.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and top_k.search(whole.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize(
    "job", [language_id.predict_languages, secret_scan.find_secrets, lambda d: byte_bpe.encode_digests(d, byte_bpe.default_bpe())]
)
def test_empty_tables_give_no_rows(documents, job):
    assert job(documents([])).count() == 0
