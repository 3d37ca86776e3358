"""Toxicity from the nearest labelled examples, found exactly with block-max inverted lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeward.llm.frames import id_and_text, merge_blocks, packed, read_documents, text_groups, unpacked
from lakeward.llm.shingles import word_hashes

#: Labelled documents that serve as examples, at most.
EXAMPLES = 6000
#: A word is telling if labels depend on it this clearly (chi-square with one degree of freedom).
CLEAR = 30.0
#: What any other word counts, next to a telling one.
ORDINARY = 0.03
NEIGHBOURS = 25
#: Examples in one block of an inverted list, and blocks that are scored before the others are held against them.
BLOCK, FIRST = 64, 4
GROUP_CHARS = 1_000_000


def term_counts(words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms among a text's word hashes, and how often each occurs."""
    if not len(terms) or not len(words):
        return np.zeros(0, np.int64), np.zeros(0)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    found, counts = np.unique(at[terms[at] == words], return_counts=True)
    return found, counts.astype(float)


def run_places(starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that these runs cover, one run after another, and each run's length."""
    lengths = starts[runs + 1] - starts[runs]
    ends = np.cumsum(lengths)
    places = np.repeat(starts[runs] - ends + lengths, lengths)
    places += np.arange(len(places))
    return places, lengths


def weigh_terms(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words of the examples, as sorted hashes, and how much each tells: 1 where the label clearly depends on it."""
    sets = [np.unique(words) for words in texts]
    words, which, all_of = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True, return_counts=True)
    toxic = np.bincount(which, np.repeat(labels, [len(s) for s in sets]), len(words))
    n, t = len(labels), labels.sum()
    rest = all_of * (n - all_of) * float(t) * float(n - t)
    chi = n * (toxic * (n - t - all_of + toxic) - (all_of - toxic) * (t - toxic)) ** 2 / np.maximum(rest, 1)
    return words, np.where((all_of >= 5) & (chi >= CLEAR), 1.0, ORDINARY)


@dataclass
class Examples:
    """Labelled examples as inverted lists of unit TF-IDF vectors, with each block's largest weight.

    The entries of a term in one block of examples form a run. ``term_runs``
    says where each term's runs start, ``run_starts`` where each run's entries do.
    """

    terms: np.ndarray
    idf: np.ndarray
    ids: list
    labels: np.ndarray
    owners: np.ndarray
    held: np.ndarray
    term_runs: np.ndarray
    run_starts: np.ndarray
    run_blocks: np.ndarray
    largest: np.ndarray
    without: float = 0.0
    votes: np.ndarray | None = None
    rates: np.ndarray | None = None

    @classmethod
    def index(cls, terms: np.ndarray, idf: np.ndarray, ids: list, labels: np.ndarray, texts: list[np.ndarray]) -> Examples:
        """Index the examples, those with the same heaviest term side by side, so that whole blocks can be passed over."""
        none = np.zeros(0, np.int64)
        made = cls(terms, idf, ids, labels, none, none, none, none, none, none)
        vectors = [made.vector(words) for words in texts]
        order = np.argsort([found[weights.argmax()] if len(found) else -1 for found, weights in vectors], kind="stable")
        made.ids, made.labels = [ids[i] for i in order], labels[order]
        vectors = [vectors[i] for i in order]
        owner = np.repeat(np.arange(len(vectors)), [len(found) for found, _ in vectors])
        term = np.concatenate([none, *[found for found, _ in vectors]])
        weight = np.concatenate([np.zeros(0), *[weights for _, weights in vectors]])
        by_term = np.lexsort((owner, term))
        term, made.owners, made.held = term[by_term], owner[by_term].astype(np.int64), weight[by_term].astype(np.float32)
        block = made.owners // BLOCK
        starts = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        made.run_starts, made.run_blocks = np.append(starts, len(term)), block[starts]
        made.term_runs = np.searchsorted(term[starts], np.arange(len(terms) + 1))
        made.largest = np.maximum.reduceat(made.held, starts) if len(starts) else made.held
        made.calibrate([texts[i] for i in order])
        return made

    def vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and their weights, of length 1 together."""
        found, counts = term_counts(words, self.terms)
        weights = (1 + np.log(counts)) * self.idf[found]
        return found, weights / max(np.linalg.norm(weights), 1e-9)

    def scores(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What these runs, with a weight each, add to every example's cosine."""
        places, lengths = run_places(self.run_starts, runs)
        added = np.repeat(weights, lengths)
        added *= self.held.take(places)
        return np.bincount(self.owners.take(places), added, len(self.ids))

    def nearest(self, words: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine, and their cosines.

        The blocks with the highest possible cosines are scored first, then all
        others that can hold a nearer example than those found. Ties go to the
        first in the index, whose order depends on the texts alone.
        """
        found, weights = self.vector(words)
        runs, lengths = run_places(self.term_runs, found)
        weights, blocks = np.repeat(weights, lengths), self.run_blocks[runs]
        bounds = np.bincount(blocks, weights * self.largest[runs], -(-len(self.ids) // BLOCK))
        order = np.argsort(-bounds, kind="stable")
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for some in (order[:FIRST], order[FIRST:]):
            least = cosines[-1] if len(best) >= NEIGHBOURS else 0.0
            chosen = np.zeros(len(bounds), bool)
            # The margin covers what rounding may add to a cosine.
            chosen[some] = (bounds[some] > 0) & (bounds[some] >= least - 1e-6)
            if not chosen.any():
                continue
            used = chosen[blocks]
            scores = self.scores(runs[used], weights[used])
            if leave_out >= 0:
                scores[leave_out] = 0
            if len(scores) > NEIGHBOURS:
                least = max(least, np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS])
            new = np.flatnonzero((scores > 0) & (scores >= least))
            best, cosines = np.append(best, new), np.append(cosines, scores[new])
            first = np.lexsort((best, -cosines))[:NEIGHBOURS]
            best, cosines = best[first], cosines[first]
        return best, cosines

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic examples, the nearer ones counting more."""
        weights = 1 / (1.05 - np.minimum(cosines, 1))
        return float((weights * self.labels[near]).sum() / weights.sum())

    def calibrate(self, texts: list[np.ndarray]) -> None:
        """Learn how often texts with a given vote are toxic, leaving each example out of its own vote."""
        near = [self.nearest(words, i) for i, words in enumerate(texts)]
        lone = np.array([not len(n) for n, _ in near], bool)
        # Without evidence no text counts as toxic, however few examples there are.
        usual = self.labels.mean() if len(self.labels) else 0.5
        self.without = float(min(0.49, (self.labels[lone].sum() + usual) / (lone.sum() + 1)))
        votes = np.array([self.vote(*n) for n in near if len(n[0])])
        order = np.argsort(votes, kind="stable")
        steps: list[list[float]] = []  # vote, toxic, count: pooled until the rates rise
        for vote, label in zip(votes[order], self.labels[~lone][order], strict=True):
            steps.append([vote, label, 1])
            while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
                last = steps.pop()
                steps[-1] = [(steps[-1][0] * steps[-1][2] + last[0] * last[2]) / (steps[-1][2] + last[2]), steps[-1][1] + last[1], steps[-1][2] + last[2]]
        self.votes = np.array([s[0] for s in steps] or [0.5])
        self.rates = np.array([(s[1] + 0.5) / (s[2] + 1) for s in steps] or [0.5])

    def score(self, words: np.ndarray) -> tuple[float, list]:
        """The probability that a text is toxic, and the ids of its nearest examples."""
        near, cosines = self.nearest(words)
        if not len(near):
            return self.without, []
        vote = self.vote(near, cosines)
        # A hundredth of the score keeps the order of votes with one rate.
        return float(0.99 * np.interp(vote, self.votes, self.rates) + 0.01 * vote), [self.ids[i] for i in near[:5]]


def learn(docs: DataFrame, labels: DataFrame, chosen: Column) -> Examples:
    """Index examples: at most 6000 different labelled texts among the rows that ``chosen`` allows.

    ``labels`` has doc_id and toxic. The examples are those whose texts have the
    smallest hashes. How rare each term is gets counted over all documents.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = docs.filter(chosen).select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id")
    some = some.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    some = some.orderBy("hash").limit(EXAMPLES).select("doc_id", "toxic", "hash")
    picked = docs.join(F.broadcast(some), "doc_id").filter(F.xxhash64("text") == F.col("hash"))
    rows = sorted({r["hash"]: r for r in picked.select("doc_id", "toxic", "text", "hash").collect()}.values(), key=lambda r: r["hash"])
    texts = word_hashes([r["text"] for r in rows], letters_only=True)
    marks = np.array([float(r["toxic"]) for r in rows])
    terms, telling = weigh_terms(texts, marks)
    held = document_counts(docs, terms)
    idf = telling * (np.log((1 + held[-1]) / (1 + held[:-1])) + 1)
    return Examples.index(terms, idf, [r["doc_id"] for r in rows], marks, texts)


def document_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each term occurs, and the number of documents at the end."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(len(terms) + 1, np.int64), 0
        for _, texts in text_groups(batches, GROUP_CHARS):
            part = len(texts[0])
            total[-1] += len(texts)
            for words in word_hashes(texts, letters_only=True):
                total[term_counts(words, terms)[0]] += 1
        yield pa.RecordBatch.from_pydict({"block": [0], "part": [part], "data": [total.tobytes()]}, arrow)

    arrow = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("data", pa.binary())])
    blocks = docs.select("doc_id", "text").mapInArrow(counted, "block int, part int, data binary")
    return merge_blocks(blocks, "int64", np.add, len(terms) + 1)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: doc_id, held_out, score, predicted and evidence.

    The score is a probability; evidence holds the ids of the nearest examples.
    Every word counts, those on which labels clearly depend the most. A text
    that shares no word with any example, an empty or a null one too, gets the
    rate of such examples, but less than 0.5, and no evidence. Rows with equal
    texts get equal scores.
    """
    docs = id_and_text(docs, id_col, text_col)
    examples = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, ~held_out(F.col("doc_id"))))
    kind = docs.schema["doc_id"].dataType
    arrow = pa.schema([("doc_id", to_arrow_type(kind)), ("score", pa.float64()), ("evidence", pa.list_(to_arrow_type(kind)))])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches, GROUP_CHARS):
            scores = [examples.value.score(words) for words in word_hashes(texts, letters_only=True)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": ids, "score": [s for s, _ in scores], "evidence": [e for _, e in scores]}, arrow
            )

    name = kind.simpleString()
    return docs.mapInArrow(scored, f"doc_id {name}, score double, evidence array<{name}>").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose score stays below 0.5."""
    plain = id_and_text(docs, id_col, text_col)
    examples = docs.sparkSession.sparkContext.broadcast(learn(plain, labels, ~held_out(F.col("doc_id"))))

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series([examples.value.score(w)[0] >= 0.5 for w in word_hashes(texts.tolist(), letters_only=True)], dtype=bool)

    return unpacked(packed(docs, id_col, text_col).filter(~toxic("text")), docs)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels table."""
    return score_toxicity(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
