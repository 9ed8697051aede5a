"""Corpus operators on small rows, odd ones included, against plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fjord.llm import (compression_quality, decontamination, html_text, language, packing, quality_rules,
                       secrets, shingle_join, token_codes, token_files, toxicity)
from fjord.llm.frames import new_folder

TEXTS = [None, "", " \n\t", "One two, THREE!", "one two, three!", "ça va été ½ don't", "x" * 5000,
         "a b c d e f g h i j k l " * 40, "a b c d e f g h i j k l " * 40, "中文 ΑΣ 😀 İ", "<|endoftext|> end"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id here", None), (3, "same id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_token_codes_round_trip():
    ids = np.random.default_rng(0).choice([0, 1, 255, 256, 65535, 65536, 1 << 31], 5000).astype(np.uint32)
    levels = token_codes.encode(ids)
    assert (token_codes.decode(levels) == ids).all()
    places = np.array([0, 4999, 511, 512, 513, 77, 77])
    assert (token_codes.lookup(levels, places) == ids[places]).all()
    assert len(token_codes.decode(token_codes.encode(ids[:0]))) == 0


def test_token_files_hold_every_document(spark, docs, empty, tokenizer_path):
    path = new_folder(spark, "test")
    token_files.write_token_files(docs, path, tokenizer_path, end_id=1)
    tok = Tokenizer.from_file(tokenizer_path)
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    expected = [tok.encode(r.text or "", add_special_tokens=False).ids + [1] for r in rows]
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == expected
    corpus = sum(expected, [])
    found = token_files.read_tokens(spark, path, [0, 3, len(corpus) - 1, len(corpus)]).collect()
    assert {(r.position, r.id) for r in found} == {(i, corpus[i]) for i in (0, 3, len(corpus) - 1)}
    path = new_folder(spark, "test")
    token_files.write_token_files(empty, path, tokenizer_path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_keeps_every_token(docs, empty, tokenizer_path):
    tok = Tokenizer.from_file(tokenizer_path)
    packed = packing.pack_documents(docs, tokenizer_path, capacity=64, end_id=0)
    rows = packed.collect()
    pieces = Counter()
    for r in docs.collect():
        ids = tok.encode(r.text or "", add_special_tokens=False).ids + [0]
        pieces.update((r.doc_id, i // 64, tuple(ids[i:i + 64])) for i in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == pieces
    whole = {r.sequence_id: r for r in packing.join_sequences(packed).collect()}
    for r in rows:
        at = r.offset * 4
        assert whole[r.sequence_id].ids[at:at + len(r.ids)] == r.ids and whole[r.sequence_id].n_tokens <= 64
    assert sum(r.n_tokens for r in whole.values()) == sum(r.length for r in rows)
    assert packing.pack_documents(empty, tokenizer_path).count() == 0


def test_secrets_match_plain_patterns(spark, docs, empty):
    made_up = ["token = 'abcdefgh12' and api_key:short", "PassWord: \"x1y2z3w4v5\" AKIA" + "Z" * 12,  # made-up secrets
               "secret=tok:en token=secret: longvalue99", "é😀 " + "0af" * 11 + " " + "a" * 31, None]
    rows = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string").unionByName(
        docs.select("doc_id", "text"))
    assign = re.compile(r'''(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)''')
    for r in secrets.scan_secrets(rows, secrets.BASE_RULES).collect():
        text = r.text or ""
        expected = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        expected += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [(s.start, s.kind, s.end) for s in r.secret_spans] == sorted(expected)
    clean = secrets.redact_secrets(secrets.scan_secrets(rows.where("doc_id = 0"))).where("text like '%SECRET%'").first()
    assert clean.text == "[SECRET]' and api_key:short"
    assert secrets.scan_secrets(empty).count() == 0


def test_trigram_query():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z]{4}") == [["aki", "kia"]]
    assert secrets.trigram_query("(abcd|xyz)?") == []


def test_quality_counts_and_empty_tables(docs, empty):
    for r in quality_rules.surface_counts(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(grams)
        inside = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    assert quality_rules.score_quality(empty, empty).count() == 0
    assert {r.ratio for r in quality_rules.score_quality(docs, empty).collect()} == {0.0}


def test_automaton_finds_all_shared_windows():
    rng = np.random.default_rng(5)
    for _ in range(300):
        def draw(most):
            return [bytes([97 + x]) for x in rng.integers(0, 3, rng.integers(0, most))]

        items, doc = [(str(i), draw(8)) for i in range(4)], draw(25)
        hit, sharing = set(), set()
        for name, words in items:
            for i in range(max(1, len(words) - 2) if words else 0):
                window = words[i:i + 3]
                for j in range(len(doc) - len(window) + 1):
                    if doc[j:j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        sharing.add(name)
        stretches, found = decontamination.ItemAutomaton(items, 3).match(doc)
        assert {i for a, b in stretches for i in range(a, b)} == hit and found == sharing


def test_benchmark_text_is_removed(spark, docs, empty, monkeypatch):
    passage = "p1 p2 p3 p4 p5 p6 p7 p8 p9 p10 p11"
    items = spark.createDataFrame([(1, passage), (2, None), (3, "Rare pair"), (3, "")], "item_id long, text string")
    rows = spark.createDataFrame([(1, f"keep this. {passage.upper()}! " + "more " * 20), (2, passage), (3, None),
                                  (4, "a rare, pair " + "b " * 9)], "doc_id long, text string")
    for most in (200_000, 5):   # one pass, and one for each item
        monkeypatch.setattr(decontamination, "MAX_AUTOMATON_WORDS", most)
        found = {r.doc_id: r for r in decontamination.find_benchmark_text(rows, items).collect()}
        assert [found[i]["items"] for i in (1, 2, 3, 4)] == [["1"], ["1"], [], ["3"]]
        left = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(rows, items).collect()}
        assert left[1].startswith("keep this.\n!") and left[3] is None and 2 not in left
        assert "rare" not in left[4]
    assert decontamination.find_benchmark_text(empty, items).count() == 0
    assert decontamination.find_benchmark_text(docs, empty.withColumnRenamed("doc_id", "item_id")).count() == 13


def test_benchmark_text_is_removed_by_one_worker_a_task(spark, capsys):
    rows = spark.createDataFrame([(1, "a few plain words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    decontamination.remove_benchmark_text(rows, items).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
      <nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies on this site.</p></div>
      <article><header><h1>The&nbsp;title</h1></header><p>First <b>bold</b>
      text &amp; more of it, long enough to be read.<p>Short.<form><p>Your mail</p></form>
      <p>Another paragraph with a number of plain words in it.</article>
      <div id="comments"><p>Nice article, thanks a lot for writing all of it.</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == ("The title\nFirst bold text & more of it, long enough to be read.\nShort.\n"
                                         "Another paragraph with a number of plain words in it.")
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("inner", ["div", "section", "blockquote", "table"])
@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_main_text_keeps_blocks_around_a_nested_part(outer, inner):
    long = "A long paragraph that holds nearly all of the words on this page. " * 8
    cell = f"<tr><td>{long}</td></tr>" * 3 if inner == "table" else f"<p>{long}</p>" * 3
    page = (f"<body><div><a href=x>Home</a></div><{outer}><header><h1>Title</h1></header><p>Lead.</p>"
            f"<{inner}>{cell}</{inner}><p>The end.</p></{outer}></body>")
    if outer == "div":
        page = page.replace("<header>", "").replace("</header>", "")
    assert html_text.main_text(page) == "\n".join(["Title", "Lead.", *[long.strip()] * 3, "The end."])


STORY = "<h1>Title</h1><p>A paragraph of the article, with a number of plain words in it.</p><p>The end.</p>"
STORY_TEXT = "Title\nA paragraph of the article, with a number of plain words in it.\nThe end."


@pytest.mark.parametrize("start, end", [
    ("<head><title>t</title><meta charset=utf-8><body>", ""), ("<head><title>t</title>", ""),
    ("<body><form id=f>", "</form>"), ("<body><div class='content-sidebar-wrap'>", "</div>"),
    ("<body><p>Motto</p><div class='has-sidebar'>", "<div class=sidebar><p>Other news</p></div></div>"),
    ("<body><div class='comments-open'>", "</div>"), ("<p class=notice>We moved.", "<ul><li class=menu>Home</ul>"),
    ("<form><div class='no-sidebar'>", "<div id=comments><article><p>" + "I liked it a lot. " * 30 + "</article></div></div></form>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_inside_wrappers(start, end, tag):
    found = html_text.main_text(f"<html>{start}<{tag}>{STORY}</{tag}>{end}")
    assert found == STORY_TEXT


def test_main_text_leaves_out_long_parts():
    comments = "<div id=comments>" + "<article><p>A long comment on the article above.</p></article>" * 20 + "</div>"
    teasers = "<div class=sidebar><article><p>Other news</p></article></div>"
    assert html_text.main_text(f"<main><article>{STORY}</article>{comments}</main>{teasers}") == STORY_TEXT
    assert html_text.main_text(f"{teasers}<div>{STORY}</div>{comments}") == STORY_TEXT


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("part, text", [
    ("<![et_pb_line_break_holder]><p>One.</p>", "One."), ("<![x]]>Two.", "Two."), ("<![CDATA[x]]><p>Three.</p>", "Three."),
    ("<p>The <span class='search-hit'>fox</span> ran.</p>", "The fox ran."), ("<p class='share-price'>It rose.</p>", "It rose."),
    ("<section class='related-work'><p>Others.</p></section>", "Others."), ("<div id='social-history'>Then.</div>", "Then."),
    ("<div class='share-buttons'>Share</div><p>Four.</p>", "Four."), ("<div class=ad>Buy this now, it is cheap.</div>Five.", "Five.")])
def test_main_text_keeps_parts_that_only_sound_like_others(tag, part, text):
    found = html_text.main_text(f"<body><{tag}>{STORY}{part}<p>Last words.</p></{tag}></body>")
    assert found == f"{STORY_TEXT}\n{text}\nLast words."


def test_main_text_leaves_out_comments_marked_as_articles():
    comment = "<article class=comment><p>I liked it a lot, thank you for writing it.</p></article>"
    assert html_text.main_text(f"<main><article>{STORY}</article>{comment * 3}</main>") == STORY_TEXT


def test_main_text_of_unclosed_and_equal_blocks():
    assert html_text.main_text("<div><p>The same text again.</p>" * 200) == "\n".join(["The same text again."] * 200)


def test_every_trusted_document_counts(spark):
    docs = spark.range(10_100).selectExpr("id as doc_id", "concat('w', id) as text")
    assert set(quality_rules.ratio_weights(docs, docs.select("doc_id")).first().weights) == {0.0}


def test_quality_dictionary_learns_from_whole_texts():
    rng = np.random.default_rng(4)
    mark = "a passage that only the beginning of these long texts has in common, word for word"
    texts = [f"{mark} {' '.join(map(str, rng.integers(1 << 40, size=2000)))}" for _ in range(40)]
    assert mark.encode() in compression_quality._dictionary(texts)
    assert compression_quality._dictionary(["short", "texts"]) == b"shorttexts"
    for texts in (["x" * 1_000_000], ["same words " * 50] * 1000, ["ab"] * 200_000):
        assert len(compression_quality._dictionary(texts)) <= compression_quality.DICTIONARY_BYTES


def test_rare_language_is_learned(spark):
    rows = [(0, "ελληνικά γράμματα και λέξεις", "el")] + [(i, f"plain english words number {i}", "en") for i in range(1, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    assert language.fit_languages(docs).predict("γράμματα και λέξεις")[0] == "el"


@pytest.mark.parametrize("part", [20, 40, 60, 66, 80, 85, 100])
def test_linked_sets_share_a_key(part):
    rng, similarity = np.random.default_rng(5), shingle_join.Similarity(part=part)
    levels = rng.integers(0, 5, shingle_join.BUCKETS).astype(np.uint8)
    every_shingle = shingle_join.Similarity(part=0)
    for size in range(1, 120):
        large = np.unique(rng.integers(0, (1 << 64) - 1, size, np.uint64))
        in_order = shingle_join.rare_keys(large, every_shingle, levels)
        # the least similar set that links, holding the most frequent shingles only: one key is shared, the last
        small = np.sort(in_order[size - -(-part * size // 100):])
        keys = shingle_join.rare_keys(large, similarity, levels)
        assert np.intersect1d(keys, shingle_join.rare_keys(small, similarity, levels)).tolist() == [keys[-1]]


def test_small_points_rule_out_no_link():
    rng, similarity = np.random.default_rng(6), shingle_join.Similarity(part=80)
    for size in (1, 5, 90, 1000, 60_000):
        large, other = (np.unique(rng.integers(0, (1 << 64) - 1, size, np.uint64)) for _ in range(2))
        sets = [large, rng.permutation(large)[:-(-80 * size // 100)], other]
        found = shingle_join.may_link([len(s) for s in sets], [shingle_join.small_point(s) for s in sets], similarity)
        assert found[:2].all() and found[2] == (size == 60_000)   # points can't hold the counts of so many


def test_rare_shingles_come_first(spark):
    texts = [f"common words in every text {i} own words {i} of text {i}" for i in range(50)] + [None, ""]
    docs = spark.createDataFrame([(i, (t or "").encode()) for i, t in enumerate(texts)], "id long, text binary").repartition(7)
    levels = shingle_join.shingle_levels(docs, 4)
    shared = set(shingle_join.shingle_set(texts[0].encode(), 4)) & set(shingle_join.shingle_set(texts[1].encode(), 4))
    for t in texts[:50]:
        keys = shingle_join.rare_keys(shingle_join.shingle_set(t.encode(), 4), shingle_join.Similarity(4, 60), levels)
        assert len(shared) == 2 and len(keys) and not shared & set(keys)


def test_similar_documents_match_brute_force(spark, empty, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE", 7 * 300)
    rng = np.random.default_rng(2)
    texts = [None, "", "one", "ONE", "one two"]
    for n in (3, 9, 30, 80, 200):
        base = [f"w{n}_{i}" for i in range(n)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + n // 12)):
                copy[rng.integers(n)] = f"x{rng.integers(50)}"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "one")], "doc_id long, text string")
    sets = {i: {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for i, t in enumerate(texts)}
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    got = shingle_join.similar_documents(rows.repartition(5), shingle_join.Similarity(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        None: (1, None), **{i: (len(s), root[i]) for i, s in sets.items()}}
    assert shingle_join.similar_documents(empty).count() == 0


def _f1(rows) -> float:
    right = sum(a and b for a, b in rows)
    return 2 * right / max(1, sum(a for a, _ in rows) + sum(b for _, b in rows))


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = language.fit_languages(docs.where(~held))
    found = language.identify_languages(docs.where(held), model).join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    scored = toxicity.score_toxicity(docs.where(held), toxicity.fit_toxicity(docs, labels.where(~held)))
    assert _f1([(r.toxic == 1, r.score >= 0.3) for r in scored.join(labels, "doc_id").collect()]) > 0.9
    scored = compression_quality.score_quality(docs.where(held), compression_quality.fit_quality(docs, labels.where(~held)))
    assert _f1([(r.quality == 1, r.score >= 0.5) for r in scored.join(labels, "doc_id").collect()]) > 0.93


def test_classifiers_without_labels(docs, empty):
    none = empty.selectExpr("doc_id", "1 as quality", "1 as toxic", "text as lang", "text")
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages(none)).collect()} == {"und"}
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).where("score < 0.01").count() == 13
    assert compression_quality.score_quality(docs, compression_quality.fit_quality(docs, none)).where("score > 0.99").count() == 13
