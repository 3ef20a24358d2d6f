"""Odd tables and made-up odd values in the operators of the text corpus."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from llm import exact_dedup, fingerprints, html_text, near_dedup, packing, pseudonyms, sentence_pieces, span_dedup, token_files, tokenizing, word_hashes

PASSAGE = "This made-up passage is long enough to be noticed when it comes again, since it has many words. " * 3


@pytest.mark.parametrize("wrapper", [
    "<div class='page has-sidebar'>{}</div>", "<div class='no-comments'>{}</div>", "<div class='elementor-widget elementor-widget-text'>{}</div>",
    "<form action=/>{}</form>", "<div class=menu>{}</div>", "<svg width=1 />{}", "<button-group></button-group>{}", "<p class='advert'>Buy now</p>{}",
])
def test_articles_survive_odd_wrappers(wrapper):
    page = "<body><nav>Home</nav>" + wrapper.format("<h1>Title</h1><p>The text of the article.</p>") + "<div class='comments'><article class='comment'>Me too.</article></div>"
    blocks = html_text.text_blocks(page)
    assert html_text.extract(blocks, None) == "Title\n\nThe text of the article."


def test_pseudonyms_of_security_numbers_are_valid_and_tokens_of_any_length_go(spark):
    # made-up numbers and tokens
    numbers = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in range(1, 120)]
    tokens = [f'token = "{"a1B2" * n}"' for n in (4, 20, 30, 500)]
    rows = spark.createDataFrame(list(enumerate(numbers + tokens)), "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymise(rows, "k1").orderBy("doc_id").collect()]
    assert all(re.fullmatch(pseudonyms.SSN, t) for t in out[: len(numbers)]) and len(set(out[: len(numbers)])) == len(numbers)
    assert all(a != b and len(a) == len(b) for a, b in zip(out[-4:], tokens))


def test_rows_without_an_id(spark):
    texts = [PASSAGE, PASSAGE, "Another made-up text of a few words.", None]
    docs = spark.createDataFrame([(None, t, 0, True) for t in texts] + [(5, PASSAGE, 0, True), (5, PASSAGE, 0, True)], "doc_id long, text string, n_shingles int, kept boolean")
    near = [(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()]
    assert sorted(near, key=str) == sorted([(None, 5, False)] * 2 + [(None, None, True)] * 2 + [(5, 5, True)] * 2, key=str)
    left = span_dedup.remove_repeated_passages(docs).collect()
    assert sorted(r.text for r in left if r.doc_id is None) == sorted(t or "" for t in texts)
    for rows in (docs, docs.filter("doc_id IS NULL")):
        versions = rows.selectExpr("*", "upper(text) AS edited", "text AS following")
        assert fingerprints.compare_with_edits(versions).count() == rows.count()


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        pseudonyms.pseudonymise(docs, "k1"), exact_dedup.deduplicate_alone(docs), near_dedup.near_duplicates(docs), span_dedup.remove_repeated_passages(docs),
        fingerprints.compare_with_edits(docs.selectExpr("*", "text AS edited", "text AS following")), html_text.extract_main_text(pages), packing.pack_documents(docs, tokenizing.read_tokenizer(packing.TOKENIZER)),
        sentence_pieces.encode_and_decode(docs, sentence_pieces.read_model()),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_likeness_estimates_the_exact_share():
    rng = np.random.default_rng(11)
    words = [f"w{k}" for k in range(3000)]
    errors = []
    for share in np.linspace(0, 1, 41):
        a = rng.choice(words, 800)
        b = np.concatenate([a[: int(800 * share)], rng.choice(words, 800 - int(800 * share))])
        first, second = word_hashes.shingle_sets(pa.array([" ".join(a), " ".join(b)]), fingerprints.SHINGLE_WORDS)
        exact = len(np.intersect1d(first, second)) / len(np.union1d(first, second))
        errors.append(abs(exact - fingerprints.likeness(fingerprints.fingerprint(first), fingerprints.fingerprint(second))))
    assert max(errors) < 0.12 and np.mean(errors) < 0.03


def test_near_links_equal_those_of_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    ids, texts = zip(*((r.doc_id, r.text) for r in docs.collect()))
    sets = list(word_hashes.shingle_sets(pa.array(texts), near_dedup.SHINGLE_WORDS))
    component = dict(zip(ids, ids))
    links = [
        (ids[i], ids[j]) for i in range(len(ids)) for j in range(i)
        if len(sets[i]) and len(sets[j]) and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
    ]
    for _ in ids:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert got == component and len(links) > 5


def test_token_files_allow_selective_reads(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"A short made-up text, number {k}.") for k in range(3000)], "doc_id long, text string")
    token_files.write_token_files(docs.coalesce(1), str(tmp_path / "tokens"), tokenizing.read_tokenizer(token_files.TOKENIZER))
    parts = [pq.ParquetFile(tmp_path / "tokens" / f).metadata for f in os.listdir(tmp_path / "tokens") if f.endswith(".parquet")]
    for part in filter(lambda p: p.num_row_groups, parts):
        columns = {part.row_group(0).column(c).path_in_schema: part.row_group(0).column(c) for c in range(part.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert columns["doc_id"].has_offset_index and columns["doc_id"].has_column_index
