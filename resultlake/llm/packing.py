"""Best-fit packing of documents into sequences of several permitted lengths.

Documents go longest first into the open sequence that they fill best.  Where
none has room, a new one opens at the length that costs least per word it can
expect to carry, given the documents still to come.  At the end every sequence
shrinks to the shortest permitted length that holds its contents.

Each task packs the documents it reads, batch by batch, so nothing is shuffled
and memory stays bounded by a batch; a batch holds thousands of documents, which
leaves only its last few sequences loosely filled.

Lengths are words, or with a vocabulary file tokens, the unit that training
counts in.  Each piece of a document then ends with the vocabulary's end-of-text
token, which counts as well.

Defined cases: a document longer than the longest sequence is cut between words
into pieces, all but the last full; a single word with more tokens than that is
cut inside; a null or blank text is packed with length 0 (in tokens, that of its
white space and its end); repeated rows are packed each.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.llm.token_counts import TokenCounter, read_merges
from resultlake.session import ship_package

CAPACITIES = (512, 1024, 2048, 4096)
# Cost of a sequence beside its padded length, in words: a fixed part, and attention, which doubles the cost at this length.
OVERHEAD = 64
ATTENTION = 24_576
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sequence_cost(capacity: int) -> float:
    return OVERHEAD + capacity * (1 + capacity / ATTENTION)


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """(capacity, positions in ``lengths``) of every sequence; no length may exceed the largest capacity."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    ascending = sorted(lengths)
    words_upto = [0]
    for n in ascending:
        words_upto.append(words_upto[-1] + n)
    room: list[tuple[int, int]] = []  # (space left, sequence), ascending
    sequences: list[list[int]] = []
    for placed, i in enumerate(order):
        size, waiting = lengths[i], len(order) - placed - 1

        def price(capacity: int) -> float:
            # Later documents are no longer than this one; those that fit beside it may fill the rest.
            fitting = min(bisect_right(ascending, capacity - size), waiting)
            return cost(capacity) / max(1, min(capacity, size + words_upto[fitting]))

        at = bisect_left(room, (size, -1))
        if at < len(room):
            space, chosen = room.pop(at)
        else:
            space, chosen = min((c for c in capacities if c >= size), key=lambda c: (price(c), c)), len(sequences)
            sequences.append([])
        sequences[chosen].append(i)
        insort(room, (space - size, chosen))
    return [(min(c for c in capacities if c >= sum(lengths[i] for i in s)), s) for s in sequences]


def _pieces(text: bytes, longest: int) -> Iterator[tuple[int, int, bytes]]:
    """(first word, words, text) of a document cut to at most ``longest`` words each."""
    n = len(text.split())
    if n <= longest:
        yield 0, n, text
        return
    starts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i % longest == 0]
    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(text)])):
        yield k * longest, min(longest, n - k * longest), text[a:b]


def token_pieces(counter: TokenCounter, text: bytes, longest: int) -> Iterator[tuple[int, int, bytes]]:
    """(first token, tokens, text) of a document cut to at most ``longest`` tokens each, ends of text included."""
    whole, end = text.decode("utf-8", "replace"), counter.end_of_text
    n = counter.count(whole)
    if n < longest:
        yield 0, n + 1, (whole + end).encode("utf-8", "replace")
        return
    first = 0
    for part in counter.parts(whole, longest - 1):
        n = counter.count(part)
        yield first, n + 1, (part + end).encode("utf-8", "replace")
        first += n


def pack_documents(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    capacities: tuple[int, ...] = CAPACITIES,
    with_text: bool = True,
    vocabulary: str | None = None,
) -> DataFrame:
    """One row per sequence: its capacity, what it holds in order, and the text (null without ``with_text``).

    Lengths are ``n_words``, and documents are joined by blank lines.  With the
    file of a byte-level BPE ``vocabulary`` they are ``n_tokens``, each with its end of text.
    """
    ship_package()
    longest = max(capacities)
    unit, gap = ("token", b"") if vocabulary else ("word", b"\n\n")
    model = documents.sparkSession.sparkContext.broadcast(read_merges(vocabulary)) if vocabulary else None  # bounded by the vocabulary file
    schema = pa.schema([
        ("sequence_id", pa.int64()), ("capacity", pa.int32()), (f"n_{unit}s", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), (f"first_{unit}", pa.int64()), (f"n_{unit}s", pa.int32())]))), ("text", pa.string()),
    ])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 36
        counter = TokenCounter(*model.value) if model else None
        cut = partial(token_pieces, counter) if counter else _pieces
        for batch in batches:
            pieces = [
                (doc, first, n, part)
                for doc, body in zip(batch.column(0).to_pylist(), batch.column(1))
                for first, n, part in cut(body.as_py() or b"", longest)
            ]
            rows = []
            for capacity, chosen in pack([p[2] for p in pieces], capacities):
                own = [pieces[i] for i in chosen]
                rows.append({
                    "sequence_id": number, "capacity": capacity, f"n_{unit}s": sum(p[2] for p in own),
                    "doc_ids": [p[0] for p in own],
                    "pieces": [{"doc_id": p[0], f"first_{unit}": p[1], f"n_{unit}s": p[2]} for p in own],
                    "text": gap.join(p[3] for p in own).decode("utf-8", "replace") if with_text else None,
                })
                number += 1
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    columns = (
        f"sequence_id long, capacity int, n_{unit}s int, doc_ids array<long>, "
        f"pieces array<struct<doc_id:long,first_{unit}:long,n_{unit}s:int>>, text string"
    )
    return documents.select(F.col(key).cast("long"), F.col(text).cast("binary")).mapInArrow(sequences, columns)


def document_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{input_dir}/documents.parquet"), with_text=False).drop("text")
