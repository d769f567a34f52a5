"""Packing against plain searches, and in tokens against the tokenizer's own library.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from resultlake.llm.packing import pack, pack_documents, sequence_cost
from resultlake.llm.token_counts import vocabulary_path


def plain_pack(lengths: list[int], capacities: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Best fit by looking at every open sequence, and the cheapest new one by trying every capacity."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    open_sequences: list[tuple[int, list[int]]] = []
    for placed, i in enumerate(order):
        fitting = [s for s in open_sequences if s[0] - sum(lengths[j] for j in s[1]) >= lengths[i]]
        if fitting:
            min(fitting, key=lambda s: (s[0] - sum(lengths[j] for j in s[1]), open_sequences.index(s)))[1].append(i)
            continue

        def price(capacity: int) -> float:
            waiting = sorted(lengths[j] for j in order[placed + 1 :])
            beside = sum(n for n in waiting if n <= capacity - lengths[i])
            return sequence_cost(capacity) / max(1, min(capacity, lengths[i] + beside))

        open_sequences.append((min((c for c in capacities if c >= lengths[i]), key=lambda c: (price(c), c)), [i]))
    return [(min(c for c in capacities if c >= sum(lengths[j] for j in s)), s) for _, s in open_sequences]


def test_best_fit_and_cheapest_capacity_equal_a_plain_search():
    r = random.Random(4)
    for _ in range(200):
        capacities = tuple(sorted(r.sample([8, 16, 24, 40, 64], r.randint(1, 4))))
        lengths = [r.randint(0, capacities[-1]) for _ in range(r.randint(0, 40))]
        assert pack(lengths, capacities) == plain_pack(lengths, capacities)


def test_no_sequence_exceeds_its_length_in_tokens(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary_path()
    library = tokenizers.Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    r = random.Random(5)
    texts = [" ".join("".join(r.choices("abcdefgh é1\n", k=r.randint(1, 12))) for _ in range(r.randint(0, 300))) for _ in range(60)]
    texts += [None, "", " \n\n ", "x1Y" * 5000, "\n" * 700, "a<|endoftext|>b " * 200]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(2)
    sequences = pack_documents(rows, capacities=(64, 256), vocabulary=path).collect()
    for s in sequences:
        assert s.n_tokens == count(s.text) == sum(p.n_tokens for p in s.pieces) <= s.capacity
    end = "<|endoftext|>"
    length = sum(len(s.text) for s in sequences) - len(end) * sum(len(s.pieces) for s in sequences)
    assert length == sum(len(t or "") for t in texts) and os.path.exists(path)
    assert pack_documents(rows.limit(0), vocabulary=path).isEmpty()
