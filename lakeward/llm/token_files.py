"""Token ids in compressed files: a Re-Pair grammar for every shard, with random access to documents."""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from lakeward.llm.frames import id_and_text, read_documents, text_groups
from lakeward.llm.words import spread, word_codes
from lakeward.session import ensure_checkpoint_dir

#: Characters of text that make one shard of a file; a longer text makes a shard of its own.
SHARD_CHARS = 4_000_000
#: A pair is frequent if at least one in so many places of a shard has it.
FREQUENT = 8192
#: Bytes of encoded words that a Python worker remembers between shards, roughly.
REMEMBERED = 160_000_000


class WordEncoder:
    """Encodes each distinct word once with the tokenizers library.

    Fits tokenizers that drop white space, as a word's ids then don't depend on its neighbours.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}
        self.room = REMEMBERED

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the number of ids of each."""
        codes, starts, words = word_codes([text.replace("\n", " ") for text in texts])
        values = [self.known.get(word) for word in words]
        new = [i for i, value in enumerate(values) if value is None]
        for at in range(0, len(new), 10_000):
            part = [words[i] for i in new[at : at + 10_000]]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            for i, word, encoding in zip(new[at : at + 10_000], part, found, strict=True):
                values[i] = struct.pack(f"<{len(encoding)}I", *encoding.ids)
                if self.room > 0:  # the words met first are mostly the common ones
                    self.known[word] = values[i]
                    self.room -= 150 + 4 * len(word) + len(values[i])
        values.append(int(end_id).to_bytes(4, "little"))
        cuts = np.cumsum([0, *map(len, values)]) // 4
        codes = np.insert(codes, starts[1:], len(words))
        ids, at = spread(np.frombuffer(b"".join(values), "<u4"), cuts, codes)
        return ids, np.diff(at[starts + np.arange(len(starts))])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(tokenizer_file)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the shortened ids, and the pair behind each new id.

    Rule k stands for id ``2 ** 16 + k``, or the first power of 2 above all
    ids if that is higher. Each round counts all neighbouring pairs, makes a
    rule of every frequent one, and replaces them, the more frequent first
    where two overlap. It ends when no pair is frequent.
    """
    first = _first_rule(ids)
    rules: list[np.ndarray] = []
    made = 0
    while len(ids) > 1:
        pair = ids[:-1].astype(np.uint64)
        pair <<= np.uint64(32)
        pair |= ids[1:]
        bucket = pair * np.uint64(0x9E3779B97F4A7C15)
        bucket >>= np.uint64(44)
        bucket = bucket.view(np.int64)
        least = max(2, len(ids) // FREQUENT)
        often = np.flatnonzero((np.bincount(bucket, minlength=1 << 20) >= least)[bucket])
        found, which, counts = np.unique(pair[often], return_inverse=True, return_counts=True)
        if not len(found) or counts.max() < least:
            break
        order = np.argsort(-counts, kind="stable")[: int((counts >= least).sum())]
        place = np.full(len(found), len(order), np.int32)
        place[order] = np.arange(len(order))
        ranks = place[which]
        some = ranks < len(order)
        taken, ranks = _apart(often[some], ranks[some], len(order), len(ids))
        used, new = np.unique(ranks, return_inverse=True)
        kept = np.ones(len(ids), bool)
        kept[taken + 1] = False
        pairs = found[order[used]]
        ids = ids.copy()
        ids[taken] = first + made + new
        ids = ids[kept]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        made += len(used)
    return ids, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)


def _first_rule(ids: np.ndarray) -> int:
    return max(1 << 16, 1 << int(ids.max(initial=0)).bit_length())


def _apart(places: np.ndarray, ranks: np.ndarray, none: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, no two of them next to each other, and their ranks.

    ``places`` are those of frequent pairs among ``size`` ids; any other pair has rank ``none``.
    A pair goes before its neighbours if it ranks lower than both. In a run of
    one id, every second pair goes.
    """
    rank = np.full(size + 1, none, np.int32)  # one more stands before the first
    rank[1 + places] = ranks
    left, right = rank[places], rank[2 + places]
    low = ranks < left
    same = np.flatnonzero(ranks == left)
    if len(same):  # overlapping places of one pair: count from the start of their run
        at = np.arange(len(same))
        starts = np.diff(places[same], prepend=-2) > 1
        low[same] = (at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 1
    low &= ranks <= right
    taken = np.flatnonzero(low)
    taken = taken[np.diff(places[taken], prepend=-2) > 1]
    return places[taken], ranks[taken]


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """The number of original ids behind each rule."""
    lengths = np.ones(len(rules), np.int64)
    for k, pair in enumerate(rules.tolist()):
        lengths[k] = sum(1 if x < first else lengths[x - first] for x in pair)
    return lengths


def expand(ids: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The original ids behind shortened ones."""
    pieces: list[np.ndarray] = []
    for pair in rules.tolist():
        pieces.append(np.concatenate([pieces[x - first] if x >= first else np.array([x], np.uint32) for x in pair]))
    if not pieces:
        return ids
    starts = np.cumsum([0, *map(len, pieces)])
    new = ids >= first
    lengths = np.ones(len(ids), np.int64)
    lengths[new] = np.diff(starts)[ids[new] - first]
    out = np.repeat(ids, lengths)
    out[np.repeat(new, lengths)] = spread(np.concatenate(pieces), starts, ids[new] - first)[0]
    return out


def read_span(shard: dict, start: int, end: int) -> np.ndarray:
    """The original ids from ``start`` to ``end`` of one stored shard; only the part around them is expanded."""
    ids, rules = np.frombuffer(shard["ids"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    behind = np.frombuffer(shard["rule_lengths"], "<i8")
    lengths = np.ones(len(ids), np.int64)
    new = ids >= shard["first_rule"]
    lengths[new] = behind[ids[new] - shard["first_rule"]]
    ends = np.cumsum(lengths)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    offset = ends[a - 1] if a else 0
    return expand(ids[a:b], shard["first_rule"], rules)[start - offset : end - offset]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, add ``end_id`` and write all ids to ``path`` in ascending order of document ids.

    A file holds shards. A shard is one Parquet row with the shortened ids, the
    rules and their expansion lengths, and the ids and token counts of its
    documents. A null text has only the end id; null document ids come first.
    Rows with one document id stand together, in any order.
    """
    kind = docs.schema[id_col].dataType

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        for number, (doc_ids, texts) in enumerate(text_groups(batches, SHARD_CHARS)):
            ids, counts = encoder.encode(texts, end_id)
            short, rules = compress(ids)
            first = _first_rule(ids)
            row = [part, number, len(ids), doc_ids, counts, first, short.astype("<u4").tobytes(),
                   rules.astype("<u4").tobytes(), expansion_lengths(first, rules).astype("<i8").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, arrow.types, strict=True)], schema=arrow)

    arrow = pa.schema(
        [("part", pa.int32()), ("number", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(to_arrow_type(kind))),
         ("counts", pa.list_(pa.int64())), ("first_rule", pa.int64()), ("ids", pa.binary()), ("rules", pa.binary()),
         ("rule_lengths", pa.binary())]
    )
    schema = (
        f"part int, number int, n_ids long, doc_ids array<{kind.simpleString()}>, counts array<long>, "
        "first_rule long, ids binary, rules binary, rule_lengths binary"
    )
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id", F.xxhash64("text"))
    ordered.sortWithinPartitions("doc_id").mapInArrow(shards, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """The documents of written files: doc_id, start, n_tokens and ids (binary, little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before. With ``digests``,
    ids_crc32 (unsigned) takes the place of ids.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        files.select("part", "number", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("in_part"))
        .join(parts, "part")
        .select("part", "number", (F.col("part_start") + F.col("in_part")).alias("start"))
    )
    kind = files.schema["doc_ids"].dataType.elementType
    value, out = (("ids_crc32", pa.int64()), "long") if digests else (("ids", pa.binary()), "binary")
    arrow = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("doc_id", to_arrow_type(kind)), ("at", pa.int64()), ("n_tokens", pa.int64()), value])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
                ids = expand(np.frombuffer(shard["ids"], "<u4"), shard["first_rule"], rules)
                ends = np.cumsum([0, *shard["counts"]]).tolist()
                pieces = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"part": [shard["part"]] * len(pieces), "number": [shard["number"]] * len(pieces),
                     "doc_id": shard["doc_ids"], "at": ends[:-1], "n_tokens": shard["counts"],
                     value[0]: [zlib.crc32(x) if digests else x.tobytes() for x in pieces]},
                    arrow,
                )

    rows = files.select("part", "number", "doc_ids", "counts", "first_rule", "ids", "rules").mapInArrow(
        decoded, f"part int, number int, doc_id {kind.simpleString()}, at long, n_tokens long, {value[0]} {out}"
    )
    return rows.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", value[0]
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files, read them back, and return where they lie and their checksums."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_documents(spark, folder), path, tokenizer, end_id=2)
    return read_token_files(spark, path, digests=True)
