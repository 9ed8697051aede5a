"""The corpus queries and the pipeline over a folder of small made-up tables, odd rows included,
against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fjord.llm import queries

SPACE = r"[^\x20\x09-\x0D]+"
PASSAGE = " ".join(f"exam{i}" for i in range(25))
SECRET = "AKIA" + "MADEUPKEY0" * 2   # made up for this test


def _documents() -> dict:
    rng = np.random.default_rng(8)
    words = [f"word{i}" for i in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words, n))

    long = prose(200)
    texts = [None, "", " \n ", prose(60), long, long, long.replace("word7 ", "word8 ", 1), f"{prose(70)} {PASSAGE} {prose(30)}",
             f"{prose(80)} {SECRET} password = madeup-secret-1", prose(3000), "same line\nsame line\n" * 40, "Few words & signs #1",
             PASSAGE.upper(), "é ü 漢字 " * 30]
    return {i * 7: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs = [(i, t, ["de", "en", None][i % 3], f"s{i % 2}" if i else None, "mine", "kept as it is") for i, t in _documents().items()]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_words string, kept string"),
              "labels": ([(i, i // 7 % 2, int(i % 5 == 0)) for i in _documents()], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, PASSAGE), (2, None), (3, "not there")], "item_id long, text string"),
              "pages": ([(1, "u", f"<nav>Home</nav><p>{PASSAGE}</p>"), (2, None, None)], "page_id long, url string, html string"),
              "embeddings": ([(i, [float(i % 9)] * (64 - i % 2)) for i in range(50)], "vec_id long, embedding array<float>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return str(path)


def _by_id(df) -> dict:
    rows = df.collect()
    found = {r[0]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def tokens():
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tok.encode(t or "", add_special_tokens=False).ids for i, t in _documents().items()}


def _crc(ids: list) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_file_index(spark, folder, tokens):
    found, start = _by_id(queries.token_file_index(spark, folder)), 0
    for i, ids in sorted(tokens.items()):
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids) + 1, _crc([*ids, 1]))
        start += len(ids) + 1


def test_packed_documents(spark, folder, tokens):
    rows = queries.packed_documents(spark, folder).collect()
    cut = {(i, p): [*ids, 0][p * 2048:(p + 1) * 2048] for i, ids in tokens.items() for p in range(len(ids) // 2048 + 1)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == {
        (i, p): (p * 2048, len(ids), _crc(ids)) for (i, p), ids in cut.items()}
    end: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 2048 and len(end) <= 1.2 * sum(end.values()) / 2048 + 1   # few sequences


def test_quality_verdicts(spark, folder):
    found = _by_id(queries.quality_verdicts(spark, folder))
    for i, text in _documents().items():
        text, words = text or "", re.findall(SPACE, text or "")
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        grams = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        inside = {j + k for j, g in enumerate(grams) if Counter(grams)[g] > 1 for k in range(3)} if len(words) < 999 else None
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if inside is not None:
            assert r["n_repeat_words"] == len(inside) and r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (r["kept"] and r["base_failed"])


def test_secret_scan_and_benchmark_overlap(spark, folder):
    found, shared = _by_id(queries.secret_scan(spark, folder)), _by_id(queries.benchmark_overlap(spark, folder))
    for i, text in _documents().items():
        secret = SECRET in (text or "")
        at = (text or "").find(SECRET)
        spans = f"access:{at}:{at + len(SECRET)},assign:{at + len(SECRET) + 1}:{len(text or '')}" if secret else ""
        assert (found[i]["n_access"], found[i]["n_assign"], found[i]["n_hex"]) == (secret, secret, 0)
        assert found[i]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        hit = 25 if PASSAGE in (text or "").lower() else 0
        assert (shared[i]["n_hit"], shared[i]["contaminated"]) == (hit, hit > 0)
        assert shared[i]["items_sha256"] == hashlib.sha256(b"1" if hit else b"").hexdigest()


def test_classifier_queries_score_every_document(spark, folder):
    for query, folds, held in ((queries.languages, 5, 0), (queries.document_quality, 3, 1), (queries.document_toxicity, 4, 2)):
        found = _by_id(query(spark, folder))
        assert set(found) == set(_documents())
        for i, r in found.items():
            assert r["held_out"] == (zlib.crc32(str(i).encode()) % folds == held) and 0 <= r["score"] <= 1
            if "predicted" in r:
                assert r["predicted"] == (r["score"] >= (0.5 if folds == 3 else 0.3))


def test_other_queries(spark, folder):
    assert _by_id(queries.page_texts(spark, folder)) == {
        1: {"page_id": 1, "url": "u", "text": PASSAGE, "n_chars": len(PASSAGE)}, 2: {"page_id": 2, "url": None, "text": "", "n_chars": 0}}
    groups = _by_id(queries.similar_texts(spark, folder))
    assert {i: r["component_id"] for i, r in groups.items() if r["component_id"] != i} == {35: 28, 42: 28}
    left = _by_id(queries.texts_without_repeats(spark, folder))
    assert (left[35]["n_removed"], left[84]["n_removed"]) == (200, 0)
    audit = queries.filter_interactions(spark, folder).collect()
    assert len(audit) == 3 * 600 and {r.part for r in audit} == {"", "s0", "s1"}
    clusters = queries.vector_clusters(spark, folder).collect()
    assert len(clusters) == 25 and clusters[0].inertia == sum(r.distance for r in clusters)


def test_queries_without_rows(spark, folder):
    for query in (queries.token_file_index, queries.packed_documents, queries.quality_verdicts, queries.secret_scan,
                  queries.benchmark_overlap, queries.languages, queries.document_quality, queries.document_toxicity,
                  queries.page_texts, queries.similar_texts, queries.texts_without_repeats, queries.filter_interactions,
                  queries.vector_clusters, corpus_pipeline.run):
        assert query(spark, f"{folder}/empty").count() == 0, query


def test_pipeline_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        assert {(r.n_words, r.kept) for r in rows} <= {("mine", "kept as it is")}
        kept[name] = {r.doc_id: r.text for r in rows}
    texts = _documents()
    assert set(texts) - set(kept["n-gram Jaccard join"]) == {35, 42}
    assert all(PASSAGE not in (t or "").lower() for t in kept["benchmark decontamination"].values())
    assert SECRET not in kept["secret scans"][56] and kept["secret scans"][28] == texts[28]
    assert not {0, 7, 14, 70, 77} & set(kept["quality rules"])
    assert corpus_pipeline.run(spark, folder).count() > 0
