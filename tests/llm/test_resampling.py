"""Resampling against a plain calculation.  All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from fleetveil.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    *[f"Common words and rare{i} ones; the code x{i % 7} runs, {i} times over " * 3 for i in range(60)],
    *["the target's own phrase returns here again and AGAIN with the same words in it "
      f"{'more ' * (i % 5)}of the same kind of thing" for i in range(40)],
    None, "", "...", "\x00 é É", "short text", "long " * 50_000]
TARGET = ["the target's own phrase returns here again", None, "same words of the same kind"]


def runs(text: str | None, longest: int) -> list[bytes]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)]


def plain_draw(docs, target, longest: int, percent: int, seed: int) -> list[tuple]:
    buckets = [[crc32(f) % 10_000 for f in runs(t, longest)] for _, t in docs]
    source = Counter(b for row in buckets for b in row)
    wanted = Counter(crc32(f) % 10_000 for t in target for f in runs(t, longest))
    s, t = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for (doc_id, text), found in zip(docs, buckets):
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
                   for b in found)
        weight = gain // len(found) if found else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(found), weight, score, len(runs(text, 1)) >= 20))
    order = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {d: i for i, (_, d) in enumerate(order[:len(order) * percent // 100], 1)}
    return [(*r[:4], rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_draw_equals_plain_calculation(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "HEAD", 30)  # most features are computed
    docs = list(enumerate(TEXTS))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(table.repartition(3), target, 30, longest, seed=5)
    assert sorted(map(tuple, got.collect())) == plain_draw(docs, TARGET, longest, 30, 5)


def test_documents_like_the_target_are_drawn(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    target = spark.createDataFrame([(t,) for t in TARGET * 500], "text string")
    drawn = [r.doc_id for r in resampling.resample(table, target).where("rank > 0").collect()]
    assert len(drawn) == 10 and sum(60 <= d < 100 for d in drawn) >= 8


def test_repeated_rows_and_empty_tables(spark):
    rows = [(7, TEXTS[0])] * 10 + [(None, TEXTS[1])] * 10
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(table, table.limit(0), percent=50).collect()
    assert len(got) == 20 and sorted(r.rank for r in got if r.rank) == list(range(1, 11))
    assert len({r.doc_id for r in got if r.rank}) == 1
    assert resampling.resample(table.limit(0), table).count() == 0


def test_lowered_counts_keep_the_frequent():
    counts = Counter({b"the": 90, b"of": 50, **{b"%d" % i: 1 for i in range(10)}})
    resampling._lower(counts)
    assert counts == {b"the": 89, b"of": 49}
