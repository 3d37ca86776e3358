"""Secrets in texts: fixed rules, and a small character network for what the rules miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeward.llm.frames import id_and_text, read_documents, stored, text_groups

#: The rules by kind, each with the least length of the given group (0: the whole match).
RULES = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2, 12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: What the network judges: every long run of characters that keys are made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Candidates that are no secrets: numbers, addresses and host names.
ORDINARY = re.compile(r"[0-9.-]+|[A-Za-z0-9._%+-]*@?[a-z0-9-]+(\.[a-z]+)+")
#: Characters before a candidate, and in all, that the network sees.
BEFORE, WIDTH = 24, 64
#: Candidates that train one copy of the network.
SHARE = 50_000
#: The share of labelled secrets that the threshold must find.
RECALL = 0.95
FILTERS, SPAN, TRAITS = 24, 5, 10
GROUP_CHARS = 4_000_000


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """What the rules find: (kind, start, end), by start and then in the order of the rules."""
    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                spans.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _traits() -> np.ndarray:
    """What the network knows of each ASCII character; others count as letters of a text."""
    table = np.zeros((129, TRAITS), np.float32)
    for code in range(128):
        char = chr(code)
        table[code, 0] = char.isdigit()
        table[code, 1] = char.lower() in "abcdef"
        table[code, 2] = char.lower() in "aeiou"
        table[code, 3] = char.isalpha()
        table[code, 4] = char in "+/_-"
        table[code, 5] = char in ":="
        table[code, 6] = char in "\"'"
        table[code, 7] = char.isspace()
        table[code, 8] = char == "."
    table[128, 3] = 1
    return table


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Character codes of each candidate and its surroundings; a last plane marks the candidate itself."""
    codes = np.full((len(spans), 2, WIDTH), 32, np.uint8)
    for row, (start, end) in enumerate(spans):
        part = text[max(0, start - BEFORE) : start - BEFORE + WIDTH]
        at = max(0, BEFORE - start)
        codes[row, 0, at : at + len(part)] = [min(ord(c), 128) for c in part]
        codes[row, 1] = 0
        codes[row, 1, BEFORE : min(WIDTH, BEFORE + end - start)] = 1
    return codes


class CharacterNetwork:
    """One convolution over characters, its largest and mean responses, and a logistic output."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.traits = _traits()
        self.filters = rng.normal(0, 0.2, (SPAN * TRAITS, FILTERS)).astype(np.float32)
        self.offsets = np.zeros(FILTERS, np.float32)
        self.output = rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.threshold = 1.1  # nothing reaches it

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = self.traits[codes[:, 0]].copy()
        seen[:, :, TRAITS - 1] = codes[:, 1]
        runs = np.lib.stride_tricks.sliding_window_view(seen, SPAN, axis=1)
        runs = runs.transpose(0, 1, 3, 2).reshape(len(codes), WIDTH - SPAN + 1, -1)
        active = np.maximum(runs @ self.filters + self.offsets, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1)], axis=1)
        return runs, active, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30)))

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """The probability that each candidate is a secret."""
        parts = [self._forward(codes[i : i + 2048])[-1] for i in range(0, len(codes), 2048)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def weights(self) -> list[np.ndarray]:
        """All that is learned, apart from the threshold."""
        return [self.filters, self.offsets, self.output, self.bias]

    def fit(self, codes: np.ndarray, labels: np.ndarray, seed: int = 7) -> bool:
        """Learn from all candidates by Adam on small batches; False if they are all secrets, or none is.

        Secrets are rare. Each batch has 16 of them for 64 others, and they weigh
        as much as those. Few candidates are gone through up to 12 times.
        """
        rng = np.random.default_rng(seed)
        secrets, others = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        if not len(secrets) or not len(others):
            return False
        batches = max(-(-len(others) // 64), -(-len(secrets) // 16))
        importance = np.repeat(np.array([4, 1], np.float32), [16, 64]) / 128
        weights = self.weights()
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(min(12, max(1, 900 // batches))):
            dealt = [np.resize(rng.permutation(x), (batches, n)) for x, n in ((secrets, 16), (others, 64))]
            for batch in np.concatenate(dealt, axis=1):
                runs, active, pooled, found = self._forward(codes[batch])
                error = ((found - labels[batch]) * importance).astype(np.float32)
                back = error[:, None] * self.output
                grown = np.repeat(back[:, None, FILTERS:] / active.shape[1], active.shape[1], axis=1)
                rows, columns = np.ogrid[: len(batch), :FILTERS]
                grown[rows, active.argmax(axis=1), columns] += back[:, :FILTERS]
                grown *= active > 0
                slopes = [np.tensordot(runs, grown, ([0, 1], [0, 1])), grown.sum(axis=(0, 1)), pooled.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return True


def _overlaps(start: int, end: int, spans: list[tuple[str, int, int]]) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def labelled_candidates(text: str) -> Iterator[tuple[np.ndarray, int]]:
    """Windows of a text's candidates with labels.

    Findings of the rules for assignments and access keys are secrets, runs
    without digits, numbers, addresses and host names are none, and all others
    are left open. A second copy without its surroundings teaches what a secret
    itself looks like, and one in capitals that case doesn't matter.
    """
    spans = [s for s in rule_spans(text) if s[0] != "hex"]
    for match in CANDIDATE.finditer(text):
        secret = _overlaps(*match.span(), spans)
        if secret or not re.search("[0-9]", match[0]) or ORDINARY.fullmatch(match[0]):
            yield windows(text, [match.span()])[0], int(secret)
            yield windows(match[0], [(0, len(match[0]))])[0], int(secret)
            yield windows(match[0].upper(), [(0, len(match[0]))])[0], int(secret)


def _codes(windows_of: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows_of), np.uint8).reshape(-1, 2, WIDTH)


def learn(docs: DataFrame) -> CharacterNetwork:
    """Train on the distinct labelled candidates of all texts.

    They are dealt out in shares. Each share trains a copy of the network, and
    the network is the mean of the copies. A fifth of the candidates is held
    back and sets the threshold.
    """
    arrow = pa.schema([("window", pa.binary()), ("label", pa.int32())])

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for text in batch.column("text").to_pylist() for x in labelled_candidates(text)]
            yield pa.RecordBatch.from_pydict({"window": [w.tobytes() for w, _ in rows], "label": [y for _, y in rows]}, arrow)

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        rows, network = rows.sort_values(["window", "label"]), CharacterNetwork()
        learned = network.fit(_codes(rows["window"]), rows["label"].to_numpy())
        return pd.DataFrame({"weights": [np.concatenate([w.ravel() for w in network.weights()])] if learned else []}, dtype=object)

    found = stored(docs.select("text").mapInArrow(labelled, "window binary, label int").distinct())
    place = F.xxhash64("window")
    used = found.filter(F.pmod(place, F.lit(5)) > 0)
    shares = max(1, used.count() // SHARE)
    copies = used.groupBy(F.pmod(F.xxhash64("window", F.lit(1)), F.lit(shares))).applyInPandas(trained, "weights array<float>")
    mean = copies.select(F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(F.avg("weight").alias("weight"))
    network, at = CharacterNetwork(), 0
    learned = np.array([r["weight"] for r in mean.orderBy("at").collect()], np.float32)  # as many as the network has weights
    if len(learned):
        for weights in network.weights():
            weights[...] = learned[at : at + weights.size].reshape(weights.shape)
            at += weights.size
        set_threshold(network, found.filter(F.pmod(place, F.lit(5)) == 0))
    return network


def set_threshold(network: CharacterNetwork, held: DataFrame) -> None:
    """Set the threshold on candidates that the network hasn't learned from.

    It is 0.5, or higher if ordinary text needs it, but never so high that it
    finds less than 95 % of these secrets. Without any secret, nothing reaches it.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.predict(_codes(batch.column("window").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array((scores * 10_000).astype(np.int32))], ["label", "score"])

    counts = held.mapInArrow(scored, "label int, score int").groupBy("label", "score").count()
    rows = sorted((r["label"], r["score"], r["count"]) for r in counts.collect())  # 20,002 at most

    def score_at(label: int, share: float) -> float | None:
        scores, held_by = np.array([r[1:] for r in rows if r[0] == label] or np.zeros((0, 2)), np.int64).T
        below = np.cumsum(held_by)
        return float(scores[np.searchsorted(below, int(share * below[-1]), "right")]) / 10_000 if len(below) else None

    secret, clear = score_at(1, 1 - RECALL), score_at(0, 0.999)
    if secret is not None:
        network.threshold = min(max(0.5, clear or 0.0), secret)


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns doc_id, the number of findings by rule (n_assign, n_access, n_hex),
    base_sha256 (of the rules' spans) and spans: kind:start:end in code points,
    by start. The network adds spans of kind ``learned`` where no rule has
    found anything. A null text is an empty one, without findings.
    """
    docs = id_and_text(docs, id_col, text_col)
    network = docs.sparkSession.sparkContext.broadcast(learn(docs))
    kind = docs.schema["doc_id"].dataType
    numbers = ["n_assign", "n_access", "n_hex"]
    arrow = pa.schema(
        [("doc_id", to_arrow_type(kind)), *[(n, pa.int64()) for n in numbers], ("base_sha256", pa.string()), ("spans", pa.string())]
    )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches, GROUP_CHARS):
            base = [rule_spans(text) for text in texts]
            rest = [
                [m.span() for m in CANDIDATE.finditer(text) if not (spans and _overlaps(*m.span(), spans))]
                for text, spans in zip(texts, base, strict=True)
            ]
            codes = np.concatenate([windows(t, r) for t, r in zip(texts, rest, strict=True)])
            secret = iter(network.value.predict(codes) >= network.value.threshold)
            rows = []
            for doc_id, spans, more in zip(ids, base, rest, strict=True):
                more = [("learned", *span) for span in more if next(secret)]
                kinds = [s[0] for s in spans]
                every = sorted(spans + more, key=lambda s: s[1]) if more else spans
                rows.append((doc_id, *map(kinds.count, RULES), hashlib.sha256(_joined(spans).encode()).hexdigest(), _joined(every)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow
            )

    schema = f"doc_id {kind.simpleString()}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.mapInArrow(scanned, schema)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return scan_secrets(read_documents(spark, folder))
