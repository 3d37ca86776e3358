"""Near duplicates by 64-bit fingerprints that differ in few bits, found by multi-index hashing.

A fingerprint is cut into two segments. Two fingerprints that differ in three
bits or fewer differ in at most one bit of one of the segments, so a table of
segment values, asked for a segment's own value and those one bit away, holds
every match. Candidates are then compared in all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeward.llm.components import connected_components
from lakeward.llm.frames import id_and_text, read_documents, stored, text_groups

#: Words of a shingle.
WORDS = 3
#: Bits in which linked fingerprints may differ. Two segments and one changed bit cover three.
BITS = 3
SEED = 42
#: Characters of text read at once.
GROUP_CHARS = 1_000_000
#: Fingerprints compared with each other in one piece; fuller table entries are split by further segments.
ENTRY = 2_000

_LOWER = bytes(range(256)).lower()


def fingerprint(text: str) -> int:
    """The fingerprint of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of three words joined by blanks, repeats included, with A-Z as a-z.
    """
    words = text.encode().translate(_LOWER).split()  # splits at exactly the six ASCII space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    count = max(1, len(words) - WORDS + 1)
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    stops = ends[min(WORDS, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and bits (the fingerprint as a signed number) of every document; 0 for texts without words."""
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType
    arrow = pa.schema([("doc_id", to_arrow_type(kind)), ("bits", pa.int64())])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches, GROUP_CHARS):
            bits = np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, arrow.field(0).type), pa.array(bits)], schema=arrow)

    return docs.mapInArrow(described, f"doc_id {kind.simpleString()}, bits long")


def table_entries(members: DataFrame, width: int) -> DataFrame:
    """Every table entry that a fingerprint stands in or asks for: columns entry, bits, low.

    ``members`` has entry (what its rows share so far), bits, and low, the
    lowest of the ``width`` bits that are not yet part of the entry. Each half
    of them becomes a segment; the other half stays open. A fingerprint asks
    for its own value and for those with one of its set bits cleared: of two
    values that differ in one bit, one has it set and so asks for the other.
    """
    half = width // 2
    parts = []
    for segment, other in ((0, half), (half, 0)):
        value = f"(shiftrightunsigned(bits, low + {segment}) & {(1 << half) - 1}L)"
        near = f"array_union(array({value}), transform(sequence(0, {half - 1}), i -> {value} & ~shiftleft(1L, i)))"
        parts.append(
            members.select(
                "entry", "bits", F.col("low").alias("was"), F.lit(segment).alias("segment"),
                F.expr(f"low + {other}").alias("low"), F.explode(F.expr(near)).alias("value"),
            )
        )
    both = parts[0].unionByName(parts[1])
    return both.select(F.xxhash64("entry", "was", "segment", "value").alias("entry"), "bits", "low")


def spanning_links(bits: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that tie together what near fingerprints tie together.

    Every fingerprint is compared with those not reached yet only, so many
    copies that lie close together take few comparisons.
    """
    near, far = [], []
    left = np.unique(bits)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = np.bitwise_count(left ^ one) <= BITS
            if close.any():
                found = left[close]
                near += [int(one)] * len(found)
                far += found.tolist()
                reached += list(found)
                left = left[~close]
    return near, far


def _search(entries: DataFrame) -> DataFrame:
    """Compare the fingerprints of each entry: links (a, b)."""
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            entry = np.concatenate([entry, batch.column("entry").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(entry, entry[-1])) if len(entry) else 0  # the last entry may go on
            yield found(entry[:whole], bits[:whole])
            entry, bits = entry[whole:], bits[whole:]
        yield found(entry, bits)

    def found(entry: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(entry)) + 1
        starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(entry)]])
        pairs = stops - starts == 2
        one, other = bits[starts[pairs]], bits[starts[pairs] + 1]
        close = np.bitwise_count(one ^ other) <= BITS
        near, far = [one[close]], [other[close]]
        for start, stop in zip(starts[stops - starts > 2].tolist(), stops[stops - starts > 2].tolist(), strict=True):
            a, b = spanning_links(bits[start:stop])
            near.append(np.array(a, np.uint64))
            far.append(np.array(b, np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (near, far)], schema=arrow)

    rows = entries.select("entry", "bits").repartition("entry").sortWithinPartitions("entry")
    return rows.mapInArrow(linked, "a long, b long").distinct()


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """The component of every fingerprint that links with another: columns node and component.

    ``distinct`` has each fingerprint once (bits). A table entry that holds
    many fingerprints is split by segments of the bits that its members don't
    share yet. After three splits at most eight bits are open.
    """
    members = distinct.select(F.lit(0).cast("long").alias("entry"), "bits", F.lit(0).alias("low"))
    links, width = None, 64
    while True:
        entries = table_entries(members, width)
        width //= 2
        held = stored(entries.groupBy("entry").agg(F.count("*").alias("held")).filter("held > 1"))
        few = held if width == 8 else held.filter(F.col("held") <= ENTRY)
        found = _search(entries.join(few.select("entry"), "entry"))
        links = found if links is None else links.unionByName(found)
        many = held.filter(F.col("held") > ENTRY)
        if width == 8 or many.isEmpty():
            return connected_components(stored(links))
        members = stored(entries.join(many.select("entry"), "entry"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 lowercase hex digits) and component_id.

    Documents link when their fingerprints differ in three bits or fewer;
    component_id is the smallest doc_id that links lead to, null ids aside.
    Null texts and texts without words have fingerprint zero and link like any
    other. Repeated rows each give a row of their own.
    """
    marks = stored(fingerprints(docs, id_col, text_col))
    least = marks.groupBy("bits").agg(F.min("doc_id").alias("least"))
    known = linked_fingerprints(least.select("bits"))
    sets = stored(
        least.join(known, least["bits"] == known["node"], "left")
        .select("bits", "least", F.coalesce("component", "bits").alias("component"))
    )
    first = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    # Another key than the grouping's: the join then shuffles anew, and Spark can split the rows of a large group.
    found = sets.join(first, "component").select(F.xxhash64("bits").alias("key"), F.col("bits").alias("of"), "component_id")
    rows = marks.withColumn("key", F.xxhash64("bits"))
    return rows.join(found, (rows["key"] == found["key"]) & (rows["bits"] == found["of"])).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that links lead to."""
    return near_duplicates(read_documents(spark, folder))
