"""The corpus operators against brute force, round trips and held-out labels.

All texts, conversations and archives here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetveil.llm import (archives, chat, components, exact_dedup, licenses, mixing, packing,
                           quality, simhash, top_scores, url_filter)
from fleetveil.session import stage_folder

DOC = "doc_id bigint, text string, source string, key string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill "


def docs_of(spark, rows):
    """Documents with a source and a column whose name operators use inside."""
    return spark.createDataFrame([(i, t, s, "k") for i, t, s in rows], DOC)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, "a b", "x"), (2, "a  b\n", "x"), (3, "ab", None), (3, "ab", None), (4, None, "y"),
            (5, "", "y"), (None, "a b c", "y"), (6, PROSE * 3000, "x"), (7, "é e\u0301 ΑΣ", "x")]
    return docs_of(spark, rows)


def test_exact_duplicates(spark, odd_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    assert len(rows) == 9
    got = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert got[1] == got[2] == got[3] == (2, 4) and got[4] == got[5] == (4, 2)
    assert got[None] == (None, 1)
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    assert {r.text_sha256 for r in rows if r.doc_id == 1} == {hashlib.sha256(b"ab").hexdigest()}


def test_repeated_rows_keep_one(spark):
    rows = exact_dedup.exact_duplicates(docs_of(spark, [(1, "a", "x")] * 3)).collect()
    assert sorted(r.kept for r in rows) == [False, False, True]


def test_directory_splits_overfull_buckets(spark):
    index = spark.range(3000).select(F.xxhash64("id").alias("key"))
    slots = exact_dedup.build_directory(index, capacity=400)
    keyed = index.withColumn("slot", F.shiftrightunsigned("key", 48)).join(slots, "slot")
    sizes = [r["count"] for r in keyed.groupBy("bucket").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 400 and len(sizes) >= 8


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(i % 9, 2)]) for i in range(900)]
    docs = docs_of(spark, rows + [(1000, None, None)])
    mixed = mixing.mix(docs, mixing.word_count(), mixing.cyclic_weights(docs)).cache()
    per = mixed.groupBy("doc.source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("times") + F.col("words")).alias("taken"),
        F.max(F.col("times") + (F.col("words") > 0).cast("int")).alias("most"),
        F.sum((F.col("words") > 0).cast("int")).alias("cut")).collect()
    sizes = {r.source: r["size"] for r in per}
    targets = {r.source: r.target for r in per}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for r in per:
        assert r.taken == int(r.target) and r.cut <= 1
        assert r.most <= 3 and r.target <= 3 * r["size"]
    again = mixing.mix(docs.repartition(5), mixing.word_count(), mixing.cyclic_weights(docs))
    key = ["doc.doc_id", "times", "words"]
    assert sorted(map(tuple, mixed.select(*key).fillna(-1).collect())) == \
        sorted(map(tuple, again.select(*key).fillna(-1).collect()))


def test_a_source_of_one_long_document_is_cut(spark):
    docs = docs_of(spark, [(1, "w " * 1000, "a"), (2, "w " * 10, "b"), (3, None, "c")])
    got = {r.doc.doc_id: (r.target, r.times, r.words)
           for r in mixing.mix(docs, mixing.word_count(), mixing.cyclic_weights(docs)).collect()}
    assert got == {1: (980.0, 0, 980), 2: (30.0, 3, 0), 3: (0.0, 1, 0)}
    assert mixing.mix(docs.limit(0), mixing.word_count(), mixing.cyclic_weights(docs)).count() == 0


def test_first_words_keep_the_text_between(spark):
    row = spark.createDataFrame([(" a\n\tb  c\u00a0d e ",)], "text string").select(
        *[mixing.first_words(F.col("text"), F.lit(n)) for n in (1, 2, 3, 4)]).first()
    assert tuple(row) == (" a", " a\n\tb", " a\n\tb  c\u00a0d", " a\n\tb  c\u00a0d e")


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "one TWO", "Ä b c d e\x0bf", PROSE * 5])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) % 2 ** 64 == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5])
def test_near_links_join_all_close_fingerprints(spark, max_bits, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 50)  # also meets buckets cut into parts
    rng = np.random.default_rng(max_bits)
    marks = [int(x) for x in rng.integers(0, 2 ** 63, 60)]
    for _ in range(500):
        near = marks[rng.integers(len(marks))]
        for bit in rng.integers(0, 63, rng.integers(1, 2 * max_bits)):
            near ^= 1 << int(bit)
        marks.append(near)
    marks = sorted(set(marks))
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint"),
                               max_bits)
    found = {r.node: r.component for r in components.components(links).collect()}
    want = {m: m for m in marks}
    for _ in range(len(marks)):
        old = dict(want)
        for i, a in enumerate(marks):
            close = np.bitwise_count(np.array(marks) ^ a) <= max_bits
            want[a] = min(want[marks[j]] for j in np.flatnonzero(close))
        if old == want:
            break
    assert {m: found.get(m, m) for m in marks} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.components(links).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}


def test_near_duplicates_on_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 9
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_packing_keeps_every_token(spark, odd_docs):
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack(odd_docs.coalesce(1), path, window=256).collect()
    whole, windows = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        whole.setdefault(p.doc_id, []).append(np.frombuffer(p.ids, "<u4"))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for row in odd_docs.dropDuplicates(["doc_id"]).collect():
        want = encode(row.text or "", add_special_tokens=False).ids + [1]
        got = np.concatenate(whole[row.doc_id]).tolist()
        assert sorted(got) == sorted(want * (2 if row.doc_id == 3 else 1))
    for parts in windows.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
    full = [sum(n for _, n in parts) for parts in windows.values()]
    assert sorted(full)[1:] == [256] * (len(full) - 1)


@pytest.mark.parametrize("text", [
    "The the, THE. Émile ÉMILE, straße. ÇA µ ªº Ÿ İstanbul, ΣΑΣ. ", "a,. b., .,, ., , . don't DON'T.",
    "E\u0301te\u0301, e\u0301. \u212bngstro\u0308m.", "<|endoftext|> <|ENDOFTEXT|> The<|startoftext|>End."])
def test_word_ids_are_those_of_the_tokenizer(text):
    words = packing.WordIds(packing.default_tokenizer())
    ids = words.token_ids([words.codes(text)])[0].tolist()
    assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_packing_prefers_related_documents():
    words = packing.word_ids(packing.default_tokenizer())
    texts = ["red green blue " * 3, "iron steel copper", "green red violet", "rain snow hail", "one two",
             "three four"]
    scores = packing.Neighbours([words.codes(t) for t in texts]).scores(0)
    assert scores[2] > 0 and scores[1] == scores[3] == 0


def test_packing_never_copies_a_batch_of_long_texts():
    batches = [pa.record_batch([range(8192), ["word " * 200] * 8192, [b"%08d" % i for i in range(8192)]],
                               names=["doc_id", "text", "key"]) for _ in range(2)]
    before, most, rows = pa.total_allocated_bytes(), 0, 0
    for shard in packing.shards(iter(batches)):
        most, rows = max(most, pa.total_allocated_bytes() - before), rows + shard.num_rows
    assert rows == 2 * 8192
    assert most < batches[0].nbytes / 2


def test_marks_after_a_word_are_tokenised_once(monkeypatch):
    words, split = packing.WordIds(packing.default_tokenizer()), []
    tokenise = words._tokenise
    monkeypatch.setattr(words, "_tokenise", lambda text: split.append(text) or tokenise(text))
    text = "price$$$ Stra\u00dfe$$$ it's?! off?!"
    ids, = words.token_ids([words.codes(text)])
    assert ids[:-1].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(split) == ["$$$", "?!", "it's?!"]


def test_packing_splits_long_texts_in_parts_with_the_same_words(monkeypatch):
    texts = pa.array(["a b c", "", "c b a d", "d", " e  a "])
    words = packing.WordIds(packing.default_tokenizer())
    whole = words.codes_of(texts)
    monkeypatch.setattr(packing, "SPLIT_BYTES", 8)
    assert [c.tolist() for c in words.codes_of(texts)] == [c.tolist() for c in whole]


def test_packing_brings_distant_copies_together(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 20_000, 40)) for _ in range(1500)]
    docs = docs_of(spark, [(i, t, "x") for i, t in enumerate(texts + texts)]).coalesce(1)
    windows = {}
    for p in packing.pack(docs, packing.default_tokenizer(), window=2048).collect():
        windows.setdefault(p.doc_id, set()).add(p.sequence_id)
    apart = [i for i in range(1500)
             if min(abs(a - b) for a in windows[i] for b in windows[i + 1500]) > 1]
    assert len(apart) < 15  # the ends of tasks and windows part a few


def test_quality_on_held_out_labels(spark, medium):
    scored = quality.document_quality(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    assert scored.where("score < 0 or score > 1 or score is null").isEmpty()


def test_quality_without_labels(spark):
    empty = spark.createDataFrame([], "stats array<double>, label int")
    model = quality.fit(empty)
    assert model.probability(np.array([quality.text_statistics("")])) == pytest.approx(1)


def test_isotonic_never_falls():
    fitted = quality.isotonic(np.array([0, 3, 1, 2, 5.0]), np.ones(5))
    assert fitted.tolist() == [0, 2, 2, 2, 5]


def test_chat_round_trip():
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "\\n <\\| \\\\<|"),
             ("a\nb", "")]
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns and text.count(chat.START) == 3
    assert [chat.unescape(text[a:b]) for a, b in spans] == [turns[1][1]]


def test_best_branch_of_a_reply_tree(spark):
    rows = [("a", None, 1, 1.0), ("b", "a", 1, 9.0), ("c", "a", 1, 2.0), ("d", "c", 1, 30.0),
            ("e", "d", 1, 8.0), ("x", "gone", 2, 0.0), ("y", "z", 3, 1.0), ("z", "y", 3, 1.0)]
    trees = spark.createDataFrame(rows, "node string, parent string, conv_id int, score double")
    paths = chat.best_paths(trees).orderBy("leaf", "depth").collect()
    assert [(r.leaf, r.node) for r in paths] == [("e", "a"), ("e", "c"), ("e", "d"), ("e", "e"),
                                                 ("x", "x")]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (1, 1, "assistant", None),
            (None, 0, None, "x"), (2, 3, "assistant", "yes"), (2, 1, "user", "well?")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert {k: v.n_turns for k, v in got.items()} == {1: 3, 2: 2, None: 1}
    assert got[2].turns_sha256 == hashlib.sha256(b"user\nwell?\nassistant\nyes\n").hexdigest()
    assert got[2].loss_chars == 3


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("net", "/es/", "block")]
    urls = [(None, None), ("http://A.Example.COM/en/x?q", "example.com/en/"),
            ("https://example.com/fr", "com/"), ("http://com", None), ("no scheme", None),
            ("x://n.net/es/", "net/es/"), ("x://evilnet/es/", None), ("x://a.com#/en/", None)]
    table = spark.createDataFrame([(u, "clash") for u, _ in urls], "url string, host string")
    judged = url_filter.judge_urls(table, spark.createDataFrame(rules, "host string, path string, "
                                                                       "verdict string")).collect()
    assert {r.url: r.rule for r in judged} == dict(urls)
    assert {r.verdict for r in judged if r.rule in (None, "com/")} == {"allow"}
    assert {r.verdict for r in judged if r.rule not in (None, "com/")} == {"block"}


def test_cascade_is_exact(spark):
    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(universe.where("key like '%7'"), universe)
    keys = [f"k{i}" for i in range(20000)]
    assert cascade.contains(keys).tolist() == [k.endswith("7") for k in keys]
    assert len(cascade.levels) > 1


def test_licenses_whole_and_changed(spark):
    gpl, noise = licenses.NOTICES["GPL-3.0"], PROSE * 40
    long = " ".join(f"term{i}" for i in range(200))
    texts = [noise + gpl + " " + noise, gpl.replace("GNU", "new"), None, "", noise,
             noise + long.replace("term100 ", "") + noise]
    rows = licenses.find_licenses(docs_of(spark, [(i, t, "x") for i, t in enumerate(texts)]),
                                  {"GPL": gpl, "long": long}).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "GPL"), (5, "long")]
    assert rows[0].first_word == len(noise.split()) and rows[0].words == 12


def test_short_notices_inside_longer_texts(spark):
    texts = [PROSE + "All rights reserved. " + PROSE, "all rights reserved", "All rights", PROSE]
    rows = licenses.find_licenses(docs_of(spark, [(i, t, "x") for i, t in enumerate(texts)]),
                                  licenses.NOTICES).collect()
    assert sorted((r.doc_id, r.license, r.first_word, r.words) for r in rows) == [
        (0, "All-Rights-Reserved", len(PROSE.split()), 3), (1, "All-Rights-Reserved", 0, 3)]


@pytest.mark.parametrize("before", range(9))
def test_each_repeat_of_a_notice_is_found(before):
    gpl, factors = licenses.NOTICES["GPL-3.0"], licenses.band_factors()
    hashes = licenses.WordHashes().hashes("word " * before + (gpl + " ") * 10 + PROSE)
    found = licenses.occurrences(hashes, licenses.make_templates({"GPL": gpl}, factors), factors)
    assert list(found) == [("GPL", before + 12 * i, 12, 1.0) for i in range(10)]


def test_top_scores_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 8)), 1).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    extra = [(900, None), (950, [1.0, None]), (1000, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + extra, "vec_id bigint, embedding array<float>")
    got = top_scores.top_scores(table.repartition(4), F.col("vec_id") % 50 == 0).collect()
    steps = np.floor(256 * vectors.astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        order = sorted((-int(s), i) for i, s in enumerate(steps @ steps[q]) if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_top_scores_of_sparse_and_uneven_vectors(spark):
    rows = [(0, [0.0, 1.0, 0.0, 2.0]), (50, []), (1, [5.0]), (2, [0.0, 0.5]), (2, [0.0, 0.5]), (3, [0.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").coalesce(1)
    got = top_scores.top_scores(table, F.col("vec_id") % 50 == 0, k=3).collect()
    half = 128 * 256
    assert sorted(map(tuple, got)) == [(0, 1, 2, half), (0, 2, 2, half), (0, 3, 1, 0),
                                       (50, 1, 0, 0), (50, 2, 1, 0), (50, 3, 2, 0)]
    assert top_scores.top_scores(table.where("false"), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    html = ["<p>é</p>\r\n\r\nWARC/1.1", "", None, "<p>é</p>\r\n\r\nWARC/1.1", "x" * 3_000_000]
    table = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string")
    folder = stage_folder(spark)
    archives.write_archives(table.coalesce(1), f"{folder}/a")
    files = spark.read.format("binaryFile").load(f"{folder}/a").select("path")
    index = archives.normalise(files, f"{folder}/b")
    rows = {r.record_id: r for r in archives.read_records(index).collect()}
    assert len(rows) == 5
    for i, text in enumerate(html):
        r = rows[f"<urn:page:{i}>"]
        assert r.payload_bytes == len((text or "").encode())
        if r.record_type == "response":
            assert r.payload == (text or "").encode()
    assert rows["<urn:page:3>"].refers_to == "<urn:page:0>"
    assert rows["<urn:page:2>"].refers_to == "<urn:page:1>"
    row = index.first()
    with open(row.path.removeprefix("file:") + ".idx") as sidecar:
        assert sidecar.readline().split("\t")[:2] == [str(row.offset), str(row.length)]


def test_split_members_reads_any_gzip_layout():
    record = b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for stream in (gzip.compress(record % 1 + record % 2),
                   gzip.compress(record % 1) + gzip.compress(record % 2)):
        out = io.BytesIO()
        members = list(archives.split_members(io.BytesIO(stream), out))
        assert [m[2] for m in members] == ["<1>", "<2>"]
        at, length, _ = members[1]
        assert zlib.decompress(out.getvalue()[at:at + length], 31) == record % 2


def test_pipeline_stages_on_odd_rows(spark, odd_docs, medium):
    import corpus_pipeline

    rows = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        if name != "quality":  # the junk above would go
            rows = stage(spark, rows, medium)
            if name != "sequences":
                assert rows.columns == odd_docs.columns
        if name == "exact_copies":
            assert rows.count() == 5
    assert rows.count() > 0
    good = corpus_pipeline.good_documents(spark, odd_docs, medium)
    assert good.columns == odd_docs.columns


def test_common_words_are_counted_in_all_documents(spark):
    # Made up for the test: one word in 6 of 100 texts, one in 5, each often in its texts.
    texts = [" Six six\n" * (i < 6) + "five five " * (i < 5) + f"own{i}" for i in range(100)]
    docs = spark.createDataFrame([(x,) for x in texts], "text string").repartition(7)
    assert packing.common_words(docs) == ["six"]


def test_only_words_that_parts_hold_often_are_reported_but_counts_are_exact(spark):
    # Made up for the test: two parts of 2,000 texts; 201 and 199 of all hold a word,
    # but the second part holds it seldom.
    texts = [" ".join([f"own{i}", *["more"] * (i < 181 or 2000 <= i < 2020),
                       *["less"] * (i < 181 or 2000 <= i < 2018)]) for i in range(4000)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(x,) for x in texts], 2), "text string")
    assert packing.common_words(docs) == ["more"]
    assert packing.word_counts(docs).count() < 10
