"""Stretches of words that repeat with a fixed period, found as maximal pairs of equal word sequences.

A stretch with period p is a word sequence that stands twice, p words apart,
and that grows neither to the left nor to the right. The search sorts the
places of a text by the words that follow them, and walks the tree of their
common beginnings from the longest to the shortest. Each branch keeps its
places in lists by the word before them: only places from different branches
(the next words differ) and different lists (the words before differ) make a
maximal pair. A pair whose distance is small enough for its length is a run
as it stands.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeward.llm.frames import id_and_text, text_groups
from lakeward.llm.shingles import mixed

#: Words that a run has at least, and how often it holds its period.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Characters of text searched at once.
GROUP_CHARS = 1_000_000

Run = tuple[int, int, int]


def _repeated(words: np.ndarray, size: int) -> np.ndarray:
    """Places whose next ``size`` words (a power of 2) may stand at another place as well."""
    hashes, step = mixed(words.astype(np.uint64)), 1
    while step < size:
        after = np.concatenate([hashes[step:], np.arange(min(step, len(hashes)), dtype=np.uint64)])
        hashes, step = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + after), step * 2
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(words), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """The rank of every place by its next 1, 2, 4, ... words, until no two places share a rank.

    Places share a rank while those words are equal. Each array has one more entry, for the end.
    """
    count, step = len(words), 1
    place, key = np.arange(count), words
    rank, levels = np.zeros(count + 1, np.int32), []
    rank[count] = -1
    while True:
        order = np.argsort(key, kind="stable")
        place, key = place[order], key[order]
        at = np.arange(len(place))
        before = rank[place]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        old = np.concatenate([[True], before[1:] != before[:-1]])
        slot = before + at - np.maximum.accumulate(np.where(old, at, 0))
        rank = rank.copy()
        rank[place] = slot[np.maximum.accumulate(np.where(new, at, 0))]
        levels.append(rank)
        place = place[~(new & np.concatenate([new[1:], [True]]))]
        if not len(place):
            return levels
        key = (rank[place].astype(np.int64) << 32) + rank[np.minimum(place + step, count)] + 1
        step *= 2


def _common(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many next words each two places have in common."""
    end, length = len(levels[0]) - 1, np.zeros(len(one), np.int64)
    for power in reversed(range(len(levels))):
        rank = levels[power]
        equal = rank[np.minimum(one + length, end)] == rank[np.minimum(other + length, end)]
        length += equal.astype(np.int64) << power
    return length


class _Branch:
    """Places with a common beginning: all of them in order, and in lists by the word before."""

    __slots__ = ("by_left", "places")

    def __init__(self, place: int, left: int) -> None:
        self.places = [place]
        self.by_left = {left: [place]}

    def take(self, other: _Branch) -> None:
        few = len(other.places) < 32
        for left, held in other.by_left.items():
            for mine, new in ((self.places, held), (self.by_left.setdefault(left, []), held)):
                if few:
                    for place in new:
                        insort(mine, place)
                else:
                    mine.extend(new)
                    mine.sort()


def _join(one: _Branch, other: _Branch, depth: int, left: list[int], least: int, periods: int, found: dict) -> _Branch:
    """Put two branches together that part after ``depth`` words, and note the runs between them.

    Equal sequences that overlap this much all follow the same word, except the
    first of them. So each place of the smaller branch needs a look at two
    places of the larger one: the farthest before it and the next one after it.
    """
    if len(one.places) < len(other.places):
        one, other = other, one
    places, reach = one.places, depth // (periods - 1)
    pairs = []
    for word, held in other.by_left.items():
        for place in held:
            at = bisect_left(places, place - reach)
            if at < len(places) and places[at] < place and left[places[at]] != word:
                pairs.append((places[at], place - places[at]))
            at = bisect_right(places, place, at)
            if at < len(places) and places[at] <= place + reach and left[places[at]] != word:
                after = one.by_left[left[places[at]]]
                span = after[bisect_right(after, place) : bisect_right(after, place + reach)]
                pairs += [(place, later - place) for later in span]
    for start, period in pairs:
        if depth + period >= least:
            stretch = (start, depth + period)
            found[stretch] = min(period, found.get(stretch, period))
    one.take(other)
    return one


def find_runs(words: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[Run]:
    """All runs (start, length, smallest period) of a sequence of word numbers, by start and period.

    A run has at least ``least`` words and holds its period at least ``periods`` (2 or more) times.
    """
    shortest = -(-least * (periods - 1) // periods)  # the shorter of two periods' overlaps is never below this
    if len(words) < least:
        return []
    levels = _ranks(words)
    order = np.argsort(levels[-1][:-1])
    depths = _common(levels, order[:-1], order[1:])
    left = np.concatenate([[-1], words[:-1]])
    near = depths >= shortest
    used = np.concatenate([near, [False]]) | np.concatenate([[False], near])
    depth_after = np.where(near, depths, 0)
    depth_after = np.concatenate([depth_after, [0]])[used].tolist()
    places = order[used].tolist()
    lefts = left.tolist()
    found: dict[tuple[int, int], int] = {}
    open_branches: list[tuple[int, _Branch]] = []
    for place, depth in zip(places, depth_after, strict=True):
        branch = _Branch(place, lefts[place])
        while open_branches and open_branches[-1][0] >= max(depth, 1):
            above, held = open_branches.pop()
            branch = _join(held, branch, above, lefts, least, periods, found)
        if depth:
            open_branches.append((depth, branch))
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = pa.array([word for words in texts for word in words], pa.large_binary()).dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Word numbers differ between texts, so that no sequence goes on from one text into the next.
    words = (owner << 32) + flat.indices.to_numpy()
    out: list[list[Run]] = [[] for _ in texts]
    if len(words):
        shortest = -(-LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS)
        maybe = np.unique(owner[_repeated(words, 1 << (shortest.bit_length() - 1))])
        for text in maybe.tolist():
            out[text] = find_runs(words[starts[text] : starts[text + 1]])
    return out


def collapse(words: list[bytes], runs: list[Run]) -> str:
    """The words joined by blanks, without those that a run holds after its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, runs and collapsed.

    ``runs`` lists start (word number from 0), length and period (in words) of
    every stretch of at least 24 words that holds its smallest period three
    times or more, by start and period. ``collapsed`` has each run's first
    period only, and one blank between words. Words stand between blanks, tabs
    and line breaks. Null and empty texts have no runs and collapse to an empty
    text. Repeated rows and rows without id each give a row of their own.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    arrow = pa.schema([("doc_id", to_arrow_type(kind)), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches, GROUP_CHARS):
            words = [text.encode().split() for text in texts]  # splits at exactly the six ASCII space characters
            found = runs_of_texts(words)
            rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found]
            collapsed = [collapse(w, r) for w, r in zip(words, found, strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "runs": rows, "collapsed": collapsed}, arrow)

    schema = f"doc_id {kind.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.mapInArrow(searched, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often, and digests of all runs and the collapsed text.

    Of runs that repeat equally often, the first one counts, then that with the shortest period.
    """
    order = "struct(run.length / run.period as times, -run.start as start, -run.period as period, run.length as length)"
    found = find_periodic_runs(docs).withColumn("most", F.expr(f"array_max(transform(runs, run -> {order}))"))
    lines = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    period = -F.col("most.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        period.alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.expr(f"array_join({lines}, '')"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
