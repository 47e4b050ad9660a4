"""Search, exact duplicates and source vocabularies against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from repopulse.llm import exact_duplicates, k2_treap, packed_terms, ranked_search, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def made_up_docs(spark):
    """Made-up documents of few different words, with copies, a frequent text and odd rows."""
    rng = random.Random(5)
    words = ["a", "Be", "cé", "été", "longerword", "verylongwordofover16bytes", "x" * 70, "日本語" * 9, "z9", "ÀB"]
    words += [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(40)))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["web", "book", "é", None]), 1))
    rows += [(1000 + i, " copied\n text" + " " * (i % 3), "en", "web", 1) for i in range(200)]
    rows += [(2000, None, "fr", "web", 1), (2001, " \t", "fr", "book", 1), (None, "a Be", "en", "web", 1), (3, "a be", "en", "new", 1)]
    rows += [(2002, "a " * 30_000, "de", "web", 1)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rank int").repartition(3)


@pytest.mark.parametrize("digits", [False, True])
def test_terms_are_found_and_grouped(digits):
    texts = ["Ab ab aB,é", "", "ab9 " + "q" * 20 + " " + "q" * 20, "ab", "", "x" * 16 + "9" + "y" * 17, "Éa" * 3]
    found = packed_terms.find_terms(pa.array(["skipped", *texts]).slice(1), packed_terms.term_bytes(digits))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+" if digits else r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    expected = [(row, term) for row, text in enumerate(texts) for term in pattern.findall(text.translate(LOWER))]
    assert list(zip(found.rows.tolist(), found.text(np.arange(len(found.rows))).to_pylist())) == expected
    order, fresh = found.by_term()
    groups = np.split(order, np.flatnonzero(fresh)[1:])
    assert sorted(map(list, groups)) == sorted(
        [i for i, (_, other) in enumerate(expected) if other == term] for term in {term for _, term in expected}
    )


@pytest.mark.parametrize("shape", [(1, 1), (5, 300), (300, 5), (90, 90)])
def test_treap_finds_the_best_columns(shape):
    rng = np.random.default_rng(shape[0])
    grid = rng.integers(0, 10**6, shape) * (rng.random(shape) < 0.2)
    grid[:, : shape[1] // 4] = grid[:, :1]  # equal columns
    rows, columns = np.nonzero(grid)
    treap = k2_treap.K2Treap(*k2_treap.encode(rows, columns, grid[rows, columns]))
    for n in (1, 7, 1000):
        asked = rng.permutation(shape[0])[:6]
        weights = rng.integers(1, 9000, len(asked))
        sums = weights @ grid[asked]
        least = max(1, np.sort(sums)[::-1][min(n, len(sums)) - 1])
        found, scores = treap.best_columns(asked, weights, n, at_once=4)
        assert sorted(zip(found, scores)) == [(c, s) for c, s in enumerate(sums) if s >= least]


def best_by_brute_force(docs, queries, n):
    terms_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counted = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in docs]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    total, length = len(counted), sum(sum(counts.values()) for _, counts in counted)
    in_documents = collections.Counter(term for _, counts in counted for term in counts)
    for item_id, text in set(queries):
        scored = []
        for doc_id, counts in counted:
            m = 50 + 50 * sum(counts.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * in_documents[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(terms_of(text)) if t in counts
            )
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:n], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_search_ranks_as_brute_force_does(spark, made_up_docs, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)
    queries = [(1, "COPIED wab z9 été"), (2, None), (3, "nowhere"), (4, "a be wcb,wdb 日本語" + " w" * 9), (None, "x" * 70), (4, "text"), (4, "text")]
    ranked_search.build_index(made_up_docs, str(tmp_path / "index"), block_bytes=block_bytes)
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, score int")
    found = ranked_search.search(spark, str(tmp_path / "index"), asked, n=20).collect()
    docs = made_up_docs.select("doc_id", "text").collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(best_by_brute_force(docs, queries, 20))


def test_search_of_nothing(spark, made_up_docs, tmp_path):
    ranked_search.build_index(made_up_docs.limit(0), str(tmp_path / "none"))
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranked_search.search(spark, str(tmp_path / "none"), queries).count() == 0
    ranked_search.build_index(made_up_docs, str(tmp_path / "some"))
    assert ranked_search.search(spark, str(tmp_path / "some"), queries.limit(0)).count() == 0


@pytest.mark.parametrize("frequent_share", [0.001, 0.05, 1.0])
def test_one_of_equal_texts_stays(made_up_docs, monkeypatch, frequent_share):
    monkeypatch.setattr(exact_duplicates, "FREQUENT_SHARE", frequent_share)
    groups = collections.defaultdict(list)
    for doc_id, text in made_up_docs.select("doc_id", "text").collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = collections.Counter()
    for text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, member in enumerate(members):
            expected[member[3], members[0][3], len(members), i == 0, digest] += 1
    found = exact_duplicates.exact_duplicates(made_up_docs).collect()
    assert collections.Counter(map(tuple, found)) == expected
    kept = exact_duplicates.drop_duplicates(made_up_docs)
    assert kept.columns == made_up_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(m[0][2] for m in map(sorted, groups.values()))


def test_no_documents_have_no_duplicates(made_up_docs):
    assert exact_duplicates.exact_duplicates(made_up_docs.limit(0)).count() == 0


def divergence_by_brute_force(docs, least_documents, top):
    counts = collections.defaultdict(collections.Counter)
    in_documents = collections.defaultdict(collections.Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        in_documents[lang or ""].update(set(terms))
    for lang, seen in in_documents.items():
        kept = [term for term, n in seen.items() if n >= least_documents]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        sources = {source: shares(counter) for (of, source), counter in counts.items() if of == lang}
        overall = shares(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()))
        for source, p in sources.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in sources.items() if other != source]
            terms = [(-apart(p[t], overall[t]), t) for t in kept if counts[lang, source][t] and p[t] > overall[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda entry: (entry[0], entry[1].encode()))[:most]
                yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1))


def test_slices_hold_every_row_once():
    texts = pa.array(["skipped", "abc", None, "", "x" * 50, "de", "f"]).slice(1)
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    found = [part.column("text").to_pylist() for part in packed_terms.slices(batch, "text", 4)]
    assert found == [["abc", None, ""], ["x" * 50], ["de", "f"]]


def test_source_vocabularies_as_brute_force_finds_them(made_up_docs):
    found = source_divergence.source_divergence(made_up_docs).collect()
    docs = made_up_docs.select("lang", "source", "text").collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(divergence_by_brute_force(docs, 10, 10))
    assert source_divergence.source_divergence(made_up_docs.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    row = spark.createDataFrame([(4 * 10**12, 10**13, 7)], "count long, total long, n_terms long")
    share = row.select(source_divergence._share(row["count"], row["total"])).first()[0]
    assert share == 1 + 10**9 * (4 * 10**12 + 2) // (10**13 + 14)
