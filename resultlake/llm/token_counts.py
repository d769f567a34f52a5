"""Token counts by byte-pair merging, without producing the tokens.

A text is cut into pieces by the tokenizer's split pattern.  Each piece starts as
a linked list of byte symbols; a heap yields the adjacent pair of lowest rank,
which is merged until no known pair is left.  The count is the number of symbols
less the merges.  Pieces repeat, so every task keeps the counts of recent ones.

Works for byte-level BPE files of the ``tokenizers`` library whose pieces are
cut by the usual byte-level pattern.  Special tokens written in a text count as
one token each, the library's default.

Defined cases: a null text has no bytes and no tokens; pieces of any length are
merged whole, in n log n steps.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Pieces whose counts a task remembers.
REMEMBERED = 1_000_000
# Unicode white space, spelled out because regular-expression libraries differ on control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes as they are, others from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_merges(path: str) -> tuple[list[int], dict[tuple[int, int], tuple[int, int]], list[str]]:
    """(symbol of each byte, {(left, right): (rank, merged symbol)}, special tokens) of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    return [ids[letter] for letter in _byte_letters()], merges, [t["content"] for t in content["added_tokens"]]


def merged_length(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Number of symbols left once every mergeable pair has been merged, lowest rank first, then leftmost."""
    count = len(symbols)
    known = merges.get
    heap = [(*m, i, i + 1) for i, pair in enumerate(zip(symbols, symbols[1:])) if (m := known(pair))]
    if not heap:
        return count
    heapify(heap)
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    end = count
    while heap:
        rank, merged, left, right = heappop(heap)
        # Stale when either side has been merged since the pair was pushed.
        if after[left] != right or known((symbols[left], symbols[right])) != (rank, merged):
            continue
        count -= 1
        symbols[left] = merged
        symbols[right] = -1
        following = after[left] = after[right]
        after[right] = -1
        if following < end:
            before[following] = left
            if m := known((merged, symbols[following])):
                heappush(heap, (*m, left, following))
        previous = before[left]
        if previous >= 0 and (m := known((symbols[previous], merged))):
            heappush(heap, (*m, previous, left))
    return count


class TokenCounter:
    """Counts tokens of texts and remembers the counts of recent pieces."""

    def __init__(self, byte_symbols: list[int], merges: dict, specials: list[str]):
        import regex

        self.byte_symbols, self.merges = byte_symbols, merges
        self.pieces = regex.compile(PIECES).findall
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.end_of_text = next((s for s in specials if "end" in s), specials[0] if specials else "\n")
        self.counts: dict[str, int] = {}

    def piece(self, piece: str) -> int:
        symbols = [self.byte_symbols[b] for b in piece.encode("utf-8", "replace")]
        return merged_length(symbols, self.merges)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.specials.split(text) if self.specials else [text]
        total, counts = len(parts) - 1, self.counts
        for part in parts:
            pieces = self.pieces(part)
            for new in set(pieces).difference(counts):
                counts[new] = self.piece(new)
            total += sum(map(counts.__getitem__, pieces))
        if len(counts) > REMEMBERED:
            counts.clear()
        return total

    def parts(self, text: str, most: int) -> Iterator[str]:
        """The text cut into parts of at most ``most`` tokens each, between words where it can be."""
        cuts, at = [], 0
        for special in self.specials.finditer(text) if self.specials else ():
            cuts += [*self.pieces(text[at : special.start()]), special[0]]
            at = special.end()
        waiting = [*cuts, *self.pieces(text[at:])][::-1]
        part: list[str] = []
        tokens = 0
        while waiting:
            piece = waiting.pop()
            count = self.counts.get(piece) or self.count(piece)
            if count > most:  # one very long word
                middle = len(piece) // 2
                waiting += [piece[middle:], piece[:middle]]
            elif tokens + count <= most:
                part.append(piece)
                tokens += count
            else:
                yield "".join(part)
                part, tokens = [piece], count
        if part:
            yield "".join(part)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The usual vocabulary file, in the given folder or the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text column under the vocabulary file at ``vocabulary``."""
    ship_package()
    model = spark.sparkContext.broadcast(read_merges(vocabulary))  # bounded by the vocabulary file

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*model.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the sequence limit."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    path = vocabulary_path(tokenizer_dir)
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
