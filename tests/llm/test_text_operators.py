"""Each operator against a brute-force version or an exact round trip."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repopulse.llm import (
    decontamination, near_duplicates, page_text, perplexity, pieces, quality_rules, repeated_passages,
    sharding, simple8b, token_files, web_archive,
)
from tests.llm.conftest import SENTENCE


def vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def counted(rows):
    return collections.Counter(map(tuple, rows))


@pytest.mark.parametrize("n", [0, 1, 59, 1024, 1025, 5000])
@pytest.mark.parametrize("below", [2, 100, 60_000, 2**40, 2**64 - 1])
def test_simple8b_round_trip(n, below):
    values = np.random.default_rng(n).integers(0, below, n, dtype=np.uint64)
    assert (simple8b.unpack(*simple8b.pack(values), n) == values).all()


def test_token_file_holds_what_the_tokenizer_says(spark, odd_docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    file = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    spelled = [(70 + i, f"a  {token} b{token}c {token}") for i, token in enumerate(special)]
    odd_docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(spelled, "doc_id long, text string"))
    token_files.write_token_file(odd_docs, str(tmp_path / "ids"), file, end_id=2)
    found = token_files.read_token_file(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = collections.Counter(
        (i, tuple(tokenizer.encode(t, add_special_tokens=False).ids) + (2,)) for i, t in texts_of(odd_docs)
    )
    assert collections.Counter((row.doc_id, tuple(row.ids)) for row in found) == expected
    assert [row.start for row in found] == [sum(len(r.ids) for r in found[:k]) for k in range(len(found))]
    ids = [row.doc_id for row in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    index = token_files.token_file_index(spark, str(tmp_path / "ids")).collect()
    checksum = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert {(r.start, r.ids_crc32) for r in index} == {(r.start, checksum(r.ids)) for r in found}
    token_files.write_token_file(no_docs, str(tmp_path / "none"), file, end_id=2)
    assert token_files.token_file_index(spark, str(tmp_path / "none")).count() == 0


# Made-up pages: copies, an empty and a missing payload, a repeated row.
PAGES = [(1, "http://h/1", "<p>a"), (2, "https://h/2", "<p>a"), (3, None, "é"), (4, "u4", None), (5, "u5", ""), (5, "u5", ""), (None, "u", "z")]


@pytest.mark.parametrize("least", [0, 3])
def test_archive_gives_back_every_record(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages = pages.withColumns({"digest": F.lit(7), "payload": F.lit("other")})
    fetched = F.when(F.col("page_id") != 3, F.lit("2024-05-06 07:08:09").cast("timestamp"))
    web_archive.write_archive(pages, str(tmp_path / "a"), least_bytes=least, fetched=fetched)
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4
    largest = {"<p>a": 2, "é": 3, "": 5, "z": None}
    expected = []
    for page_id, _, payload in PAGES:
        data = (payload or "").encode()
        revisit = len(data) >= least and page_id != largest[payload or ""]
        expected.append((page_id, len(data), "revisit" if revisit else "response", largest[payload or ""] if revisit else None))
    index = web_archive.archive_index(spark, str(tmp_path / "a"))
    assert counted(index.select("page_id", "payload_bytes", "record_type", "refers_to").collect()) == counted(expected)
    for record in web_archive.read_records(spark, str(tmp_path / "a")).collect():
        header, _, block = bytes(record.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert len(block) == int(fields[b"Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        assert re.fullmatch(rb"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields[b"WARC-Date"])
        assert (fields[b"WARC-Date"] == b"2024-05-06T07:08:09Z") == (record.page_id not in (3, None))
        block = block[:-4]
        if fields[b"WARC-Target-URI"].startswith(b"http"):
            assert fields[b"Content-Type"] == b"application/http;msgtype=response"
            http, _, block = block.partition(b"\r\n\r\n")
            assert http.startswith(b"HTTP/1.1 200 OK\r\n") and http.endswith(b"Content-Length: %d" % len(record.payload))
        assert block == (b"" if fields[b"WARC-Type"] == b"revisit" else bytes(record.payload))
    web_archive.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert web_archive.archive_index(spark, str(tmp_path / "none")).count() == 0


def test_archive_notices_damage(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "a"))
    stored = spark.read.parquet(str(tmp_path / "a" / "payloads")).selectExpr("digest", "encode('y', 'UTF-8') payload")
    stored.write.parquet(str(tmp_path / "b" / "payloads"))
    spark.read.parquet(str(tmp_path / "a" / "records")).write.parquet(str(tmp_path / "b" / "records"))
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.archive_index(spark, str(tmp_path / "b")).collect()


def benchmark_words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("items", [
    [(1, SENTENCE), (2, "Lazy dog"), (3, None), (4, "!"), (5, "word1x1 word2x2 word3x3 word4x4"), (5, "fox jumps")],
    # Two texts of one id, of which the documents hold parts, and an item without an id.
    [(1, SENTENCE + " and some more words"), (1, "other words before it " + SENTENCE), (None, "quiet river bank"), (2, SENTENCE)],
    [],
])
def test_passages_equal_brute_force(spark, odd_docs, no_docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item_id, text in items:
        words = benchmark_words(text)
        size = min(len(words), 10)
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add("" if item_id is None else str(item_id))
    expected = []
    for doc_id, text in texts_of(odd_docs):
        words, hit, found = benchmark_words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if present := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= present
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    assert counted(decontamination.find_passages(odd_docs, benchmark).collect()) == counted(expected)
    kept = decontamination.remove_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum(not row[-1] for row in expected)
    assert decontamination.find_passages(no_docs, benchmark).count() == 0


def test_perplexity_model_is_a_distribution_and_finds_strange_text(spark, no_docs, monkeypatch):
    random = np.random.default_rng(1)
    grams = [
        (int(context) << 8 | last, 1, int(n))
        for context in random.integers(0, 1 << 32, 40)
        for last, n in enumerate(random.poisson(0.1, 256))
    ]
    priced = perplexity.price_grams(spark.createDataFrame(grams, "gram long, seen long, trusted long")).collect()
    sums = collections.Counter()
    for row in priced:
        sums[row.gram >> 8] += np.exp(row.log_p)
    assert len(priced) == len(grams) and np.allclose(list(sums.values()), 1)
    words = SENTENCE.split()
    rows = [(i, " ".join(words[(i * j) % len(words)] for j in range(1, 60)), "en") for i in range(1, 200)]
    rows += [(1000, "%%## @@!! ~~^^ " * 20, "en"), (1001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {row.doc_id: row for row in perplexity.judge_documents(docs, docs.where("doc_id <= 100")).collect()}
    assert not judged[1000].kept and len(judged) == len(rows)
    assert sum(judged[i].kept for i in range(101, 200)) >= 90  # not seen in training
    monkeypatch.setattr(perplexity, "COMMON", 1)  # every gram is joined
    monkeypatch.setattr(perplexity, "SLICE", 100)
    for row in perplexity.judge_documents(docs, docs.where("doc_id <= 100")).collect():
        assert row.perplexity == pytest.approx(judged[row.doc_id].perplexity, rel=1e-5)
    assert perplexity.judge_documents(no_docs, no_docs).count() == 0


def test_scoring_many_texts_takes_little_memory():
    text = SENTENCE * (2000 // len(SENTENCE))
    n = 5000
    batch = pa.RecordBatch.from_pydict({
        "doc_id": range(n), "lang": ["en"] * n, "held_out": pa.nulls(n, pa.bool_()), "text_key": range(n), "text": [text] * n,
    })
    codes = np.unique(np.concatenate([codes for codes, _ in perplexity._grams(pa.array([text]), 1000)]))
    prices = np.append(-np.ones(len(codes), np.float32), np.float32(0))
    tracemalloc.start()
    try:
        scored = [row for part in perplexity._score(iter([batch]), np.append(codes, 2**63 - 1), prices, prices)
                  for row in zip(*(part.column(name).to_pylist() for name in ("doc_id", "gram", "known")))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored == [(i, -1 - i, -len(text) - 1.0) for i in range(n)]
    assert peak < 5 * batch.nbytes


def test_a_few_toxic_words_in_a_long_text_are_found(spark, monkeypatch):
    # Made-up texts; the insults are invented for the test.
    words = SENTENCE.split()
    text = lambda i: [words[(i * j + j * j // 7) % len(words)] for j in range(1, 300)]
    rude = lambda i: " ".join(text(i)[:150] + ["you", "stupid", "worthless", "clown"] + text(i)[150:])
    rows = [(i, " ".join(text(i)), "en") for i in range(200)] + [(i, rude(i), "en") for i in range(1000, 1040)]
    rows += [(1039, rude(1039), "en"), (1038, "short", "en"), (2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judge = lambda: perplexity.judge_documents(
        docs, docs.where("doc_id < 150"), toxic_ids=docs.where("doc_id BETWEEN 1000 AND 1019")
    ).collect()
    judged = {row.doc_id: row for row in judge()}
    assert not any(judged[i].kept for i in range(1020, 1040))  # not seen in training
    assert sum(judged[i].kept for i in range(150, 200)) >= 45
    monkeypatch.setattr(perplexity, "COMMON", 3000)  # some grams are joined, some not
    monkeypatch.setattr(perplexity, "SLICE", 100)
    for row in judge():
        assert row.suspicion == pytest.approx(judged[row.doc_id].suspicion, rel=1e-4, abs=1e-4)


def test_common_lines_are_a_longest_common_subsequence():
    random = np.random.default_rng(3)
    for _ in range(300):
        a, b = (random.integers(0, 4, random.integers(0, 9)).tolist() for _ in "ab")
        lengths = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1, j + 1] = lengths[i, j] + 1 if x == y else max(lengths[i, j + 1], lengths[i + 1, j])
        found, rest = sorted(page_text.common_lines(a, b)), iter(b)
        assert len(found) == lengths[-1, -1] and all(a[i] in rest for i in found)


def test_main_text_of_pages(spark):
    # Made-up pages of one site, with and without an article element.
    site = "<body><div>My site</div>{}<div>All rights</div>"
    rows = [
        (1, "http://h/a/1", site.format("<p>First &amp; <b>bo</b>ld\n text<p>More")),
        (2, "http://h/a/2", site.format("<p>Second")),
        (3, "http://h/b/1", "<nav>Menu</nav><article><h1>Title</h1><p>My site<div class='comments'>Nice!</div></article><p>x"),
        (4, None, "<p>Alone<script>var a='<p>';</script>"), (5, "http://g/a/1", None), (5, "not a url", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [(1, "First & bold text\nMore"), (2, "Second"), (3, "Title\nMy site\nx"), (4, "Alone"), (5, ""), (5, "")]
    expected = [(*rows[i - 1][:2], text, len(text)) for i, text in texts[:-1]] + [(5, "not a url", "", 0)]
    assert counted(page_text.main_text(pages).collect()) == counted(expected)
    assert page_text.main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><article><p>Story</article><div class='sidebar'>Links</div>",
    "<body><article class='post category-social'><p>Story<article class='comment'>Nice!</article></article>",
    "<main><div class='has-sidebar'><article>Story</article><div id='comments'><article>Nice!</article></div></div></main>",
    "<html class='no-cookie'><body id='page-header'><p>Story<div class='ad'>Buy</div>",
])
def test_labels_of_the_page_frame_hide_no_text(page):
    assert page_text.extract(page, None) == "Story"


@pytest.mark.parametrize("page, text", [
    ("<article><p class='ad'>Buy now<p>Story one<p>Story two</article>", "Story one\nStory two"),
    ("<article><ul><li class='ad'>Buy<ul><li>now</ul><li>Story</ul><p class='ad'>Buy<div>End</div></article>", "Story\nEnd"),
    ("<article><table><tr><td class='ad'>Buy<td>a<tr class='ad'><td>Buy<tbody><tr><th>b</table>", "a\nb"),
    ("<article><dl><dt class='ad'>Buy<dd>a<dt>b</dl><table><td class='ad'><ul><li>Buy</ul><p>now</table>", "a\nb"),
])
def test_elements_without_an_end_tag_hide_nothing_after_them(page, text):
    assert page_text.extract(page, None) == text


def test_the_neighbour_shows_what_to_delete():
    # Made-up pages: unlabelled lines around the article, and a story that both carry.
    page = "<div>My site</div><article><p>Same story</article><div>Written by Ann</div><div>All rights</div>"
    other = "<div>My site</div><article><p>Same story</article><div>All rights</div>"
    nearest = [page_text._hash(line) for line, _ in page_text.page_lines(other)]
    assert page_text.extract(page, nearest) == "Same story\nWritten by Ann"
    assert page_text.extract(page, None) == "Same story"


def test_nearest_page_is_found_across_partitions(spark):
    rows = [("h", f"/{i // 2:04d}/{i}", i, [i]) for i in range(300)] + [("g", "/0000/1", 999, [999])]
    pages = spark.createDataFrame(rows, "host string, path string, page_key long, lines array<long>")
    nearest = {row.page_key: row.nearest for row in page_text.nearest_lines(pages.repartition(7)).collect()}
    assert nearest == {i: [i ^ 1] for i in range(300)}


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_shards_are_even_and_keep_copies_together(spark, odd_docs, shards):
    copies = spark.createDataFrame([(i, f"copy {i % 20}") for i in range(100, 160)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(copies)
    placed = sharding.balanced_shards(docs, shards).collect()
    sizes = lambda text: (len(text.encode()) + 16, zlib.crc32(text.encode()))
    assert counted((r.doc_id, r.size, r.text_crc32) for r in placed) == counted((i, *sizes(t)) for i, t in texts_of(docs))
    slots = collections.defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    counts = [len(slots[shard]) for shard in range(shards)]
    assert sum(counts) == len(placed) and max(counts) - min(counts) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.balanced_shards(docs.limit(0), shards).count() == 0


def test_copies_stay_together_where_shards_have_room(spark):
    rows = [(i, f"copy {i % 20}") for i in range(60)] + [(i, f"text {i}") for i in range(60, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = collections.defaultdict(set)
    for row in sharding.balanced_shards(docs, 5).collect():
        shards[rows[row.doc_id][1]].add(row.shard)
    assert len(shards) == 360 and all(len(found) == 1 for found in shards.values())


def test_pieces_are_those_of_the_library_and_decode_exactly(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    file = vocabulary("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    coded = pieces.decode_documents(pieces.encode_documents(odd_docs, file), file).collect()
    expected = collections.Counter((i, tuple(model.encode(t)), t) for i, t in texts_of(odd_docs))
    assert collections.Counter((r.doc_id, tuple(r.pieces), r.text) for r in coded) == expected
    assert pieces.encode_documents(no_docs, file).count() == 0


def test_workers_keep_no_words_between_tasks(spark, odd_docs):
    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(len(coder.words) for coder in pieces._CODERS.values())]})

    pieces.encode_documents(odd_docs, vocabulary("piece_bpe_32k.model")).collect()
    assert {row.n for row in spark.range(20).mapInArrow(held, "n long").collect()} == {0}


def test_quality_counts_equal_brute_force(spark, odd_docs, no_docs):
    extra = spark.createDataFrame(
        [(20, "a b c a b c\nx\nx\n \nx"), (21, "r " * 300), (22, "## | $$ %% " * 30)], "doc_id long, text string"
    )
    docs = odd_docs.select("doc_id", "text").union(extra)
    expected = []
    for doc_id, text in texts_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {window for window, n in collections.Counter(windows).items() if n > 1}
        repeated = len({i + j for i, window in enumerate(windows) if window in often for j in range(3)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed))
    found = quality_rules.quality_signals(docs).collect()
    assert counted(row[:-1] for row in found) == counted(expected)
    assert not any(row.kept and row.base_failed for row in found)
    assert quality_rules.quality_signals(no_docs).count() == 0


def test_cascade_keeps_what_every_rule_accepts(odd_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns and [row.doc_id for row in kept.collect()] == [7]


def test_near_duplicate_groups_equal_brute_force(spark, odd_docs, no_docs):
    base = [f"w{i}" for i in range(400)]
    near = [(100 + k, " ".join(base[:k] + ["changed"] + base[k:])) for k in range(0, 40, 4)]
    docs = odd_docs.where("doc_id != 8").select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    marks = {doc_id: near_duplicates.simhash(text) for doc_id, text in texts_of(docs)}
    group = {doc_id: doc_id for doc_id in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {doc_id: (f"{marks[doc_id]:016x}", group[doc_id]) for doc_id in marks}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_no_table_of_fingerprints_is_gathered_by_the_driver(spark, odd_docs):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # any broadcast table is too large
    try:
        assert near_duplicates.near_duplicate_groups(odd_docs).count() == odd_docs.count()
        assert near_duplicates.keep_one_of_each(odd_docs).count() == 8
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_one_row_stays_of_each_group(odd_docs):
    kept = near_duplicates.keep_one_of_each(odd_docs.union(odd_docs))
    assert kept.columns == odd_docs.columns
    ids = collections.Counter(row.doc_id for row in kept.collect())
    assert ids == collections.Counter([1, 3, 6, 7, 8, 8, 9, None])


@pytest.mark.parametrize("frequent", [1, 3, repeated_passages.FREQUENT])
def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    block = "".join(chr(97 + i * i % 23) for i in range(120))
    extra = [(50, block), (51, "x" + block[:60] + "é" + block[50:]), (52, "a" * 200), (53, "b" + "a" * 80), (54, block[20:90] * 2)]
    docs = odd_docs.where("doc_id != 8").select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = {doc_id: text.encode() for doc_id, text in texts_of(docs)}
    first = {}
    for doc_id in sorted(texts, key=lambda i: (i is None, i)):
        for i in range(len(texts[doc_id]) - 49):
            first.setdefault(texts[doc_id][i : i + 50], doc_id)
    expected = {}
    for doc_id, data in texts.items():
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] != doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[doc_id] = (doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    found = {row.doc_id: tuple(row) for row in repeated_passages.repeated_passages(docs).collect()}
    assert found == expected
    cut = {row.doc_id: row.text for row in repeated_passages.cut_repeated_passages(docs).collect()}
    assert all(len((cut[i] or "").encode()) <= len(data) - expected[i][2] for i, data in texts.items())
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_a_passage_in_every_text_meets_in_no_single_task(spark):
    passage = "".join(map(chr, np.random.default_rng(5).integers(97, 123, 400)))
    rows = [(i, f"{i * 7919:050d}{passage}{i * 104729:050d}".encode()) for i in range(1000)]
    texts = spark.createDataFrame(rows, "text_key long, data binary")
    frequent = repeated_passages._frequent(texts, share=100)
    prints = repeated_passages._prints(np.frombuffer(rows[0][1], np.uint8))
    assert np.isin(prints[50:400], frequent).all()
    batch = pa.RecordBatch.from_pylist([{"text_key": i, "id_key": i, "prints": b"", "data": data} for i, data in rows])
    sent = pa.Table.from_batches(repeated_passages._stretches(8, frequent)(iter([batch])))
    assert max(collections.Counter(sent["print"].to_pylist()).values()) < 10


def test_stretches_travel_compressed_and_come_back_whole():
    words = np.random.default_rng(7).choice([f"word{i}" for i in range(300)], (40, 200))
    rows = [
        {"text_key": i * 7919, "id_key": i, "prints": b"", "data": " ".join(line).encode()} for i, line in enumerate(words)
    ]
    prints = np.concatenate([repeated_passages._prints(np.frombuffer(row["data"], np.uint8)) for row in rows])
    none = np.zeros(0, np.uint64)
    part, rest = repeated_passages._places(np.unique(prints), np.zeros(1, np.int64), 4, none)
    shared = (rest.astype(np.uint64) | part.astype(np.uint64) << np.uint64(32)).tobytes()
    batch = pa.RecordBatch.from_pylist([row | {"prints": shared} for row in rows])
    sent = pa.Table.from_batches(repeated_passages._stretches(4, none)(iter([batch])))
    packed = list(repeated_passages._packed(4, iter(sent.to_batches())))
    assert sum(b.nbytes for b in packed) < sent.nbytes / 2
    columns = ["text_key", "id_key", "place", "data"]
    back = pa.Table.from_batches(repeated_passages._unpacked(iter(packed))).select(columns)
    assert sorted(map(str, back.to_pylist())) == sorted(map(str, sent.select(columns).to_pylist()))


def test_strings_are_compared_in_shares_of_bounded_size(monkeypatch):
    random = np.random.default_rng(11)
    passages = [random.integers(0, 256, 300, np.uint8).tobytes() for _ in range(40)]
    texts = [b"".join(passages[i] for i in random.integers(0, 40, 6)) for _ in range(60)]
    prints = np.unique(np.concatenate([repeated_passages._prints(np.frombuffer(text, np.uint8)) for text in texts]))
    shared = (prints >> np.uint64(32)).astype(np.uint32).tobytes()
    batch = pa.RecordBatch.from_pylist(
        [{"text_key": i * 7919, "id_key": i, "prints": shared, "data": text} for i, text in enumerate(texts)]
    )
    # Every other fingerprint is a frequent one, whose strings travel singly.
    packed = list(repeated_passages._packed(1, repeated_passages._stretches(1, prints[::2])(iter([batch]))))
    compared, strings = [], repeated_passages._strings

    def counted_strings(rows):
        found = strings(rows)
        compared.append(len(found[0]))
        return found

    def covered():
        spans = pa.Table.from_batches(repeated_passages._repeats(repeated_passages._unpacked(iter(packed)))).to_pylist()
        return {(span["id_key"], at) for span in spans for at in range(span["start"], span["end"])}

    monkeypatch.setattr(repeated_passages, "_strings", counted_strings)
    whole = covered()
    monkeypatch.setattr(repeated_passages, "STRETCH_BYTES", 20_000)
    total = sum(compared)
    compared.clear()
    assert covered() == whole and len(whole) > 10_000
    assert sum(compared) == total and max(compared) < total / 4


@pytest.mark.parametrize("operator", [repeated_passages.repeated_passages, repeated_passages.cut_repeated_passages])
def test_documents_are_shuffled_once_for_both_joins(spark, operator):
    docs = spark.createDataFrame([(i, f"text {i} " * 20, "en") for i in range(4)], "doc_id long, text string, lang string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else shuffles are only shared while the query runs
    try:
        plan = operator(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    whole = [line for line in plan.splitlines() if "Exchange hashpartitioning(text_key" in line and "REPARTITION_BY_NUM" in line]
    assert len([line for line in whole if "ReusedExchange" not in line]) == 1
