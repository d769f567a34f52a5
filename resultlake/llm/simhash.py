"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint bit is set when more than half of the document's shingle hashes
have it set.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Copies share a fingerprint, so only distinct fingerprints are compared.  With at
most ``max_bits`` differing bits, two fingerprints agree entirely on one of
``max_bits + 1`` segments; each segment's values deal them out to tasks, and
every task links its share with a Gray-order hierarchical index.  A task returns
at most one link per fingerprint, never all pairs of a group.

Defined cases: letters A-Z are lower-cased; a text with fewer words than a
shingle is one shingle; a null or blank text has the fingerprint zero and links
like any other; repeated rows share a group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.llm.components import connected_components
from resultlake.llm.hamming_index import near_groups
from resultlake.session import ship_package, stage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints that one task indexes, about.
INDEXED_TOGETHER = 60_000


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(documents: DataFrame, text: str = "text", keep: list[str] | None = None, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (the columns ``keep``, all by default) and its ``fingerprint`` as a long."""
    ship_package()

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words_per_shingle) for t in texts), pa.int64())

    keep = documents.columns if keep is None else keep
    return documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), fingerprints(F.col(text).cast("binary")).alias("fingerprint")
    )


def fingerprint_groups(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(node, component)`` for the fingerprints that link to another one; ``distinct`` has each ``fingerprint`` once."""
    ship_package()
    segments = max_bits + 1
    width = -(-64 // segments)
    shares = max(0, min(width - 1, (distinct.count() // INDEXED_TOGETHER).bit_length()))

    # Each segment in turn is rotated to the top, where its first bits choose the task.
    dealt = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, range(segments)))).alias("segment")).withColumn(
        "share", _top_bits(F.col("fingerprint"), F.col("segment"), width, segments, shares)
    )

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        start = key[0].as_py() * width
        turn = np.uint64(start)
        back = np.uint64((64 - start) % 64)
        codes = rows["fingerprint"].to_numpy().view(np.uint64)
        turned = (codes << turn) | (codes >> back) if turn else codes
        size = min(width, 64 - start)
        ordered, first = near_groups(turned, max_bits, ((1 << size) - 1) << (64 - size))
        linked = np.flatnonzero(first != np.arange(len(first)))
        plain = ((ordered >> turn) | (ordered << back) if turn else ordered).view(np.int64)
        return pa.table({"a": plain[linked], "b": plain[first[linked]]})

    # A number of its own, since small rows with much work must not be merged into few tasks.
    spread = dealt.repartition(segments << shares, "segment", "share")
    return connected_components(spread.groupBy("segment", "share").applyInArrow(link, "a long, b long"))


def _top_bits(code, segment, width: int, segments: int, bits: int):
    if bits == 0:
        return F.lit(0).cast("long")
    turned = [F.shiftrightunsigned(F.shiftleft(code, s * width), 64 - bits) for s in range(segments)]
    return F.element_at(F.array(*turned), segment + 1)


def _grouped(documents: DataFrame, text: str, key: str, keep: list[str], words_per_shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Stored rows with their ``fingerprint`` and unique number ``at``; and ``leader`` (key, at), the first row of its group, per fingerprint."""
    marked = with_fingerprints(documents, text, keep, words_per_shingle).withColumn("at", F.monotonically_increasing_id())
    stored = stage(marked, "fingerprints")  # written once, so the row numbers hold from here on
    leader = F.struct(F.col(f"row.`{key}`").isNull().alias("missing"), F.col(f"row.`{key}`").alias("key"), "at")
    copies = stage(stored.groupBy("fingerprint").agg(F.min(leader).alias("leader")), "distinct-fingerprints")
    groups = fingerprint_groups(copies.select("fingerprint"), max_bits)
    placed = copies.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    leaders = placed.groupBy("component").agg(F.min("leader").alias("leader"))
    return stored, stage(placed.select("fingerprint", "component").join(leaders, "component").select("fingerprint", "leader"), "duplicate-groups")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``row``, ``fingerprint`` (long), ``component_id`` (smallest key of its group) and ``first`` (true for one row of each group)."""
    stored, of = _grouped(documents, text, key, documents.columns if keep is None else keep, words_per_shingle, max_bits)
    return stored.join(of, "fingerprint").select(
        "row", "fingerprint", F.col("leader.key").alias("component_id"), (F.col("at") == F.col("leader.at")).alias("first")
    )


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    return near_duplicates(documents, keep=["doc_id"]).select(
        "row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    Texts meet the list of first rows by row number, of which there is one each, however often a text is copied.
    """
    stored, of = _grouped(documents, text, key, documents.columns, SHINGLE_WORDS, MAX_BITS)
    return stored.join(of.select("leader.at").distinct(), "at", "left_semi").select("row.*")
