"""Byte-level BPE by replaying all merges, in rank order, over the distinct words of a task's texts."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from lakeward.llm.frames import id_and_text, read_documents, text_groups
from lakeward.llm.words import spread, word_codes

#: How the vocabulary's texts are split into words before merging.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: White space that touches a blank, or a blank at the end.
BLANKS = r" (?:[\s\v\x{85}\pZ]|$)|[\s\v\x{85}\pZ] "
#: Characters of text whose words are merged together.
GROUP_CHARS = 1_500_000
#: Bytes of encoded parts of texts that a Python worker remembers between groups, roughly.
REMEMBERED = 60_000_000


class MergeReplay:
    """Encodes words by a rank file, and decodes ids.

    All words lie in one array of ids, linked to their neighbours. An inverted
    index leads from the rank of a pair to the positions where it stands. The
    lowest rank in the index is merged in every word that has it, and only the
    pairs with the neighbours of a merged place are looked up anew.
    """

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, self.merged = np.array([*pairs, (1 << 62, -1)], np.int64).T.copy()
        # Tokens that may join a neighbour at a lower rank than their own.
        above = (self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF)
        self.early = set(np.concatenate([part[part > self.merged[:-1]] for part in above]).tolist())
        tokens = {rank: token for token, rank in ranks.items()}
        tokens = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.cumsum([0, *map(len, tokens)])
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair merges to, or -1. Negative ids are in no pair."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[pair < 0] = 0
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        raw = [word.encode("utf-8") for word in words]
        lengths = np.array([0, *map(len, raw)]) + 1  # a mark of -1 stands before, between and after the words
        ends = np.cumsum(lengths)
        ids = np.full(ends[-1], -1, np.int32)
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        ids[inside] = self.single[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        pair = np.append(self._ranks(ids[:-1], ids[1:]), -1).astype(np.int32)
        order = np.argsort(pair, kind="stable")
        order = order[np.searchsorted(pair[order], 0) :]
        ranks, cuts = np.unique(pair[order], return_index=True)
        index = {r: places.tolist() for r, places in zip(ranks.tolist(), np.split(order, cuts[1:]), strict=False)}
        waiting = list(index)
        while waiting:
            rank = heapq.heappop(waiting)
            places = np.unique(np.array(index.pop(rank)))
            places = places[pair[places] == rank]  # an earlier merge may have taken one of the two
            if not len(places):
                continue
            if rank in self.early:  # a word's next place waits, as a lower pair may come first
                first = np.diff(word[places], prepend=-1) > 0
                if not first.all():
                    index[rank] = places[~first].tolist()
                    heapq.heappush(waiting, rank)
                    places = places[first]
            else:  # of places that overlap in a run, every second one merges
                number = np.arange(len(places))
                starts = np.append(True, after[places[:-1]] != places[1:])
                places = places[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]
            right = after[places]
            beyond = after[right]
            ids[places], ids[right], pair[right] = rank, -2, -1
            after[places], before[beyond] = beyond, places
            touched = np.concatenate([before[places], places])
            pair[touched] = new = self._ranks(ids[touched], ids[after[touched]])
            found = new >= 0
            for r, place in zip(new[found].tolist(), touched[found].tolist(), strict=True):
                if r in index:
                    index[r].append(place)
                else:
                    index[r] = [place]
                    heapq.heappush(waiting, r)
        left = ids >= 0
        counts = np.bincount(word[left], minlength=len(lengths))[1:]
        out, cuts = ids[left].astype("<u4").tobytes(), np.cumsum([0, *counts]) * 4
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.

        A blank between two other characters always starts a word. Texts are so
        taken apart at blanks, and each distinct part is split and merged once.
        Where more white space touches a blank, the text is one part.
        """
        plain = pc.invert(pc.match_substring_regex(pa.array(texts, pa.large_string()), BLANKS)).to_pylist()
        codes, starts, parts = word_codes([x if p else "" for x, p in zip(texts, plain, strict=True)])
        heads = [parts[c] if p else x for c, x, p in zip(codes[starts[:-1]].tolist(), texts, plain, strict=True)]
        codes = codes.copy()
        codes[starts[:-1]] = len(parts) + np.arange(len(texts))  # a text's first part has no blank before it
        values, cuts = self._parts([" " + part for part in parts] + heads)
        ids, at = spread(values, cuts, codes)
        return np.split(ids, at[starts[1:-1]])

    def _parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and where each part's ids start."""
        known = self.known
        new = [part for part in dict.fromkeys(parts) if part not in known]
        split = [SPLIT.findall(part) for part in new]
        words = list({word for found in split for word in found})
        merged = dict(zip(words, self.merge_words(words), strict=True))
        found = dict(zip(new, [b"".join([merged[word] for word in words]) for words in split], strict=True))
        codes = [known.get(part) or found.get(part, b"") for part in parts]
        for part, code in found.items():
            if self.room <= 0:  # the parts met first are mostly the common ones
                break
            known[part] = code
            self.room -= 150 + 4 * len(part) + len(code)
        return np.frombuffer(b"".join(codes), "<u4"), np.cumsum([0, *map(len, codes)]) // 4

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return spread(self.token_bytes, self.token_starts, ids)[0].tobytes()


@lru_cache(maxsize=2)
def replay(rank_file: str) -> MergeReplay:
    """The encoder of a rank file, loaded once in each Python worker."""
    return MergeReplay(rank_file)


def encode_documents(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns doc_id, n_tokens, ids (binary: little-endian unsigned 32-bit
    integers) and decoded (binary: the bytes that the ids stand for), or with
    ``digests`` the SHA-256 of both instead. A null text is an empty one, with
    no ids. ``rank_file`` must be readable on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = replay(rank_file)
        for ids, texts in text_groups(batches, GROUP_CHARS):
            codes = bpe.encode(texts)
            if digests:
                sums = [hashlib.sha256(x.tobytes()).hexdigest() for x in codes]
                back = [hashlib.sha256(bpe.decode(x)).hexdigest() for x in codes]
            else:
                sums, back = [x.tobytes() for x in codes], [bpe.decode(x) for x in codes]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": ids, "n_tokens": [len(x) for x in codes], names[0]: sums, names[1]: back}, arrow
            )

    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")
    value = pa.string() if digests else pa.binary()
    arrow = pa.schema(
        [("doc_id", _arrow_type(docs, id_col)), ("n_tokens", pa.int64()), (names[0], value), (names[1], value)]
    )
    out = "string" if digests else "binary"
    schema = f"doc_id {kind}, n_tokens long, {names[0]} {out}, {names[1]} {out}"
    return id_and_text(docs, id_col, text_col).mapInArrow(encoded, schema)


def _arrow_type(docs: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema[column].dataType)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes, for every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(read_documents(spark, folder), ranks, digests=True)
