"""Operators of the text corpus on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from llm import (
    components,
    exact_dedup,
    fingerprints,
    html_text,
    near_dedup,
    packing,
    pseudonyms,
    quality,
    sentence_pieces,
    span_dedup,
    token_files,
    tokenizing,
)

WORDS = "The quick brown fox jumps over a lazy dog while seven wizards brew strong tea in old iron pots . ".split()
PASSAGE = " ".join(WORDS * 3)
TEXTS = [
    None, "", " \n ", "one", "One", PASSAGE, PASSAGE, PASSAGE + " once more", "x" * 50_000,
    "The first of all. " + PASSAGE + " The end.", "it's <|endoftext|> 日本 é. ñ", "tea  and\ttea " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    # a column that shares its name with one of the results
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_those_of_whole_texts(name):
    model = tokenizing.read_tokenizer(name)
    tokenizer = Tokenizer.from_str(model)
    got = [x.tolist() for x in tokenizing.Encoder(model).encode(pa.array(TEXTS), 2)]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]


def test_sentence_pieces_equal_the_librarys_and_decode(spark, docs, nothing):
    model = sentence_pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    for r in sentence_pieces.encode_and_decode(docs, model).collect():
        assert (r.ids, r.text) == (library.encode(TEXTS[r.doc_id] or ""), TEXTS[r.doc_id] or "")
    assert sentence_pieces.encode_and_decode(nothing, model).count() == 0


def test_windows_hold_every_id_once_and_are_full(docs, nothing):
    model = tokenizing.read_tokenizer(packing.TOKENIZER)
    pieces = packing.pack_documents(docs, model).toPandas().sort_values(["doc_id", "start"])
    encoder = tokenizing.Encoder(model)
    for doc_id, ids in enumerate(encoder.encode(pa.array(TEXTS), packing.END_ID)):
        assert np.array_equal(np.concatenate(pieces[pieces.doc_id == doc_id].ids.tolist()), ids)
    filled = pieces.groupby("sequence_id").agg(length=("length", "sum"), window=("window", "max"))
    assert (filled.length == filled.window).all() and ((filled.window & (filled.window - 1)) == 0).all()
    assert packing.pack_documents(nothing, model).count() == 0


def test_step_groups_of_a_task_are_full_but_the_last():
    rng = np.random.default_rng(3)
    packer, pieces = packing._Packer(0, packing.TIERS), []
    for k in range(3000):
        packer.add(k, np.zeros(rng.integers(1, 3000), dtype=np.int32))
        if k % 500 == 499:
            packer.pack(last=k == 2999)
            pieces += pa.Table.from_batches(packer.take(last=k == 2999), packing.PIECES).to_pylist()
    tokens = {}
    for piece in pieces:
        tokens[piece["step_group"]] = tokens.get(piece["step_group"], 0) + piece["length"]
    assert len({p["window"] for p in pieces}) > 3 and sum(tokens.values()) == sum({p["doc_id"]: p["doc_tokens"] for p in pieces}.values())
    assert {tokens[step] for step in sorted(tokens)[:-1]} == {packing.STEP_TOKENS}


def test_token_files_give_back_all_ids_in_order(spark, docs, scratch_dir):
    model = tokenizing.read_tokenizer(token_files.TOKENIZER)
    token_files.write_token_files(docs, scratch_dir + "/tokens", model)
    start = 0
    rows = sorted(token_files.read_token_files(spark, scratch_dir + "/tokens").collect())
    for row, ids in zip(rows, tokenizing.Encoder(model).encode(pa.array(TEXTS), token_files.END_ID), strict=True):
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids.tolist())
        start += len(ids)


def test_exact_copies_within_and_across_batches(spark, docs):
    index = exact_dedup.DigestIndex(spark, "known_texts", buckets=4)
    first = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index, "first").collect()}
    assert [i for i in first if not first[i].kept] == [i for i in first if i in (0, 5)]
    assert (first[0].keep_id, first[5].keep_id, first[5].group_size) == (1, 6, 2)
    assert first[3].text_sha256 == hashlib.sha256(b"one").hexdigest()
    again = exact_dedup.deduplicate(docs, index, "first")
    assert {r.doc_id: r for r in again.collect()} == first and index.rows().count() == len(set(t or "" for t in TEXTS))
    assert exact_dedup.deduplicate(docs, index, "second").filter("kept").count() == 0
    tables = spark.catalog.listTables()
    assert exact_dedup.deduplicate_alone(docs).filter("kept").count() == index.rows().count() and spark.catalog.listTables() == tables


def test_near_copies_link_and_empty_texts_do_not(docs, nothing):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(len(TEXTS))] == [0, 1, 2, 3, 3, 5, 5, 5, 8, rows[9].component_id, 10, 11]
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_links_connect_what_all_links_connect():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.choice(30, size=rng.integers(18, 30), replace=False)).astype(np.uint64) for _ in range(80)]

    def joined(links):
        parent = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                parent[a] = parent[b] = min(parent[a], parent[b])
        return parent

    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    every = [(i, j) for i in range(80) for j in range(i) if near(sets[i], sets[j])]
    assert joined(zip(*near_dedup.linked_sets(sets, 80))) == joined(every)


def test_pseudonyms_keep_format_validity_and_equality(spark):
    # made-up personal data
    texts = ["mail jo.1@example.com and jo.1@example.com", "card 4111111111111111", "card 4111111111111112",
             "born 1984-02-29, not 1983-02-29", "ip 10.1.2.3", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymise(rows, "k1").orderBy("doc_id").collect()]
    mails = out[0].split()[1::2]
    assert mails[0] == mails[1] != "jo.1@example.com" and mails[0].endswith("@example.com")
    digits = [int(d) for d in out[1][-1:4:-1]]
    assert out[1] != texts[1] and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert out[2] == texts[2] and out[3].endswith("not 1983-02-29") and out[3] != texts[3]
    assert out[4] != texts[4] and out[5:] == [None, ""]


def test_phone_numbers_of_any_grouping_get_pseudonyms(spark):
    # made-up phone numbers; the last has no valid country code, the one before too few digits
    texts = ["+33 1 42 68 53 00", "+49 30 12345678", "+4930123456789", "+44 (0)20 7946 0958", "+351 21 123 45 67", "+49 30 123", "+0 30 12345678"]
    rows = spark.createDataFrame([(k, f"Call {t}, now.") for k, t in enumerate(texts)], "doc_id long, text string")
    out = [r.text[5:-6] for r in pseudonyms.pseudonymise(rows, "k1").orderBy("doc_id").collect()]
    shape = lambda t: "".join("0" if c.isdigit() else c for c in t)
    assert [shape(t) for t in out] == [shape(t) for t in texts] and out[5:] == texts[5:]
    assert all(a != b and a[:3] == b[:3] for a, b in zip(out[:5], texts))


def test_long_mail_names_keep_their_length_and_differ(spark):
    # made-up addresses that differ in one late character
    names = ["a" * 199 + c for c in "abcdefgh"] + ["b" * 90 + c + "b" * 109 for c in "acdefghi"]
    rows = spark.createDataFrame([(k, n + "@example.com") for k, n in enumerate(names)], "doc_id long, text string")
    out = {r.text for r in pseudonyms.pseudonymise(rows, "k1").collect()}
    assert len(out) == len(names) and {len(t) for t in out} == {200 + len("@example.com")}


def test_plans_do_not_hold_the_key(spark):
    # a made-up key and address
    rows = spark.createDataFrame([(1, "jane@example.com")], "doc_id long, text string")
    out = pseudonyms.pseudonymise(rows, "madeupkey7")
    assert out.first().text != "jane@example.com"
    assert "madeupkey7" not in out._jdf.queryExecution().toString()


def test_permutations_reach_every_value_once(spark):
    number = pseudonyms._permute_number("id", 147, 487, "'k'")
    text = pseudonyms._permute_characters("lpad(cast(id AS string), 5, '0')", pseudonyms.DIGITS, "'k'")
    found = spark.range(147 * 487).selectExpr(f"{number} AS n", f"{text} AS t")
    assert found.selectExpr("count(DISTINCT n)", "max(n)", "count(DISTINCT t)").first()[:] == (71589, 71588, 71589)


def test_fingerprints_estimate_likeness(spark):
    following = TEXTS[1:] + TEXTS[:1]
    edited = [None if t is None else t + " One more sentence, made up for this test." for t in TEXTS]
    rows = spark.createDataFrame(list(zip(range(len(TEXTS)), TEXTS, edited, following)), "doc_id long, text string, edited string, following string")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(rows).collect()}
    assert len(rows) == len(TEXTS) and rows[5].fingerprint == rows[6].fingerprint
    assert rows[5].near_next == 1.0 and rows[0].fingerprint == "" and rows[8].near_next == 0.0
    assert all(r.n_chars == len(TEXTS[k] or "") for k, r in rows.items())
    assert all(r.edited_sha256 == hashlib.sha256((edited[k] or "").encode()).hexdigest() for k, r in rows.items())
    words = [set(zip(*((t or "").lower().split()[k:] for k in range(fingerprints.SHINGLE_WORDS)))) for t in (TEXTS[7], edited[7])]
    assert abs(rows[7].near_edited - len(words[0] & words[1]) / len(words[0] | words[1])) < 0.15


def test_repeated_passages_stay_once(spark):
    passage = "It holds many words that no other text holds by chance alone. " * 1 + "Each of them is read once and then again, " \
        "since passages repeat from page to page. Nobody needs a third reading of the same old words."
    texts = ["A start. " + passage, "Another start. " + passage + " An end.", "Nothing in common.", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in span_dedup.remove_repeated_passages(rows).orderBy("doc_id").collect()]
    assert left == [texts[0], "Another start. An end.", texts[2], ""]


def test_pages_lose_what_lies_beside_the_article(spark):
    page = "<html><body><nav><a href=x>Home</a></nav><article class='p{0}'><h1>T &amp; t</h1><p>Some  text<p>more</article>" \
        "<div class='comments'><p>A reader comments at length here.</p></div><footer>Imprint</footer>"
    rows = [(1, "http://a.example/1", page.format(1)), (2, "http://a.example/2", page.format(2)), (3, None, None)]
    out = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in out.orderBy("page_id").collect()] == ["T & t\n\nSome text\n\nmore"] * 2 + [""]


def test_pages_keep_the_whole_article(spark):
    body = "<div class=body><p>The longest text of number {0}, by far, stands here.</p></div>"
    pages = [
        "<body><article><h1>Title {0}</h1><p>Lead {0}</p>" + body + "<ul><li><a href=x>Source {0}</a></ul></article>",
        "<body><h1>Title {0}</h1><section class=a>First {0}</section><section class=b>Second part, longer, {0}</section>",
        "<body><main><p>Text {0}</p><table><tr><td>A table that outweighs its text {0}</table></main>",
    ]
    wrapped = "<body><div class=wrap><div class=top>Call us today</div><p>Lead {0}</p>" + body + "<div class=more><a href=x>Next {0}</a></div></div>"
    rows = [(k, f"http://{'abc'[k]}.example/", page.format(k)) for k, page in enumerate(pages)]
    rows += [(k + 10, "http://a.example/", page.format(k)) for k, page in enumerate(pages)]  # mixed templates on one host
    rows += [(k, "http://w.example/", wrapped.format(k)) for k in range(20, 24)]
    out = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text.split("\n\n") for r in out.collect()}
    longest = "The longest text of number {}, by far, stands here."
    assert texts[0] == texts[10] == ["Title 0", "Lead 0", longest.format(0), "Source 0"]
    assert texts[1] == texts[11] == ["Title 1", "First 1", "Second part, longer, 1"]
    assert texts[2] == texts[12] == ["Text 2", "A table that outweighs its text 2"]
    assert [texts[k] for k in range(20, 24)] == [[f"Lead {k}", longest.format(k)] for k in range(20, 24)]


def test_quality_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = quality.score_documents(spark, folder).filter("held_out").join(labels, "doc_id")
    assert found.selectExpr("avg(CAST(predicted = quality AS double))").first()[0] > 0.95


def test_pipeline_stages_pass_columns_on(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name


def test_null_and_repeated_ids_keep_each_text(spark):
    texts = ["one text", "another text", "a third one", "the fourth text", "the fourth text", "", PASSAGE, PASSAGE + " more"]
    ids = [None, None, 7, 7, 7, None, None, 9]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.text for r in exact.collect()) == sorted(set(texts))
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert near.schema == docs.schema
    assert sorted(r.text for r in near.collect()) == sorted({*texts} - {PASSAGE})


def test_components_of_long_paths_and_stars(spark):
    rng = np.random.default_rng(9)
    names = rng.permutation(900).tolist()
    paths = [(names[k], names[k + 1]) for k in range(0, 598) if k % 200 != 199]  # three paths of 200 vertices
    stars = [(names[600], x) for x in names[601:800]] + [(x, x) for x in names[800:]]
    edges = spark.createDataFrame(paths + stars + paths[:9], "a long, b long")
    expected = {x: min(names[a:b]) for a, b in ((0, 200), (200, 400), (400, 599), (600, 800)) for x in names[a:b]}
    rows = components.connected_components(edges).collect()
    assert {r.id: r.root for r in rows} == expected and len(rows) == len(expected)
