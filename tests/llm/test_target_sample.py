"""Resampling towards a target against a plain count.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from resultlake.llm import target_sample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, key string, rank int, score string, row long"


def features_of(text: str | None, longest: int) -> tuple[list[str], int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(lowered)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain_sample(documents: list[tuple], target: list[str | None], longest: int, buckets: int, percent: int, min_words: int) -> list[tuple]:
    bucket = lambda feature: crc32(feature.encode()) % buckets
    s, t = Counter(), Counter()
    for counts, texts in ((s, [d[1] for d in documents]), (t, target)):
        for text in texts:
            counts.update(map(bucket, features_of(text, longest)[0]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for key, text, *_ in documents:
        found, words = features_of(text, longest)
        weight = math.floor(sum(gain(bucket(f)) for f in found) / len(found)) if found else 0
        score = None
        if key is not None:
            h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, None, words])
    able = sorted((r for r in rows if r[5] >= min_words and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_sample_equals_a_plain_count(spark, longest, monkeypatch):
    monkeypatch.setattr(target_sample, "REMEMBERED", 50)
    r = random.Random(longest)
    words = ["One", "two", "étude", "ß", "x1", "same", "Other", "nine"]
    line = lambda: " ".join(r.choices(words, k=r.randint(0, 4))) + r.choice(["", ".", "  -", "\t"])
    texts = ["\n".join(line() for _ in range(r.randint(1, 30))) for _ in range(200)] + [None, "", " .\n", "one\n\n\ntwo\nthree", "w " * 30_000]
    documents = [(i, t, "k", 1, "s", 5) for i, t in enumerate(texts)]
    documents += documents[:5] + [(None, texts[0], "k", 1, "s", 5)]
    target = [r.choice(texts[:20]) for _ in range(10)] + [None]
    found = target_sample.resample(
        spark.createDataFrame(documents, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=97, percent=30
    )
    assert sorted(map(tuple, found.collect()), key=repr) == plain_sample(documents, target, longest, 97, 30, 20)


def test_no_documents_no_sample(spark):
    assert target_sample.resample(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).isEmpty()
