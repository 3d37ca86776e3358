"""Personal data in texts: fixed rules, and contexts learnt from what the rules find."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.frames import id_and_text, read_documents, same_row, stored

#: The rules by kind. Looking back, and giving nothing back once taken, keeps long runs from being read again and again.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text that a rule's match must hold, which is quick to look for.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
#: What may be an identifier: a run without blanks that holds at least four digits.
CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+(?:[0-9][^\x20\x09-\x0D0-9]*+){4,}+"
SPANS = "array<struct<start:int,end:int,found:string,kind:string>>"
#: Entries of the short arrays that long ones are cut into, and characters of the pieces of a text.
BLOCK, PIECE = 128, 1024
#: Characters before and after an identifier in which its neighbouring words are looked for.
NEAR = 40
#: Rounds of scoring, identifiers that a pattern must have met, and the score that makes a new one.
ROUNDS, SUPPORT, SURE = 3, 5, 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits of a card number add up."""
    digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.split(F.regexp_replace(found, r"(?<![0-9])0+(?=[0-9])", ""), r"\.")
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & _luhn(found)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into short arrays."""
    return F.transform(F.sequence(F.lit(0), F.size(items), F.lit(BLOCK)), lambda at: F.slice(items, at + 1, BLOCK))


def _total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0), lambda total, item: total + item["step"])


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places in code points: an array of (start, end, found).

    A match ends where the lengths of all text before it and its own add up to.
    They are added up by blocks, as a text may hold very many matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern), F.length)
    steps = F.zip_with(
        found, between, lambda f, gap: F.struct(f.alias("found"), (gap + F.coalesce(F.length(f), F.lit(0))).alias("step"))
    )

    def summed(steps: Column) -> Column:
        return F.transform(_blocks(steps), lambda block: F.struct(block.alias("steps"), _total(block).alias("step")))

    def started(blocks: Column) -> Column:
        return F.transform(
            blocks, lambda block, i: F.struct(block["steps"].alias("steps"), _total(F.slice(blocks, 1, i)).alias("at"))
        )

    def placed(block: Column) -> Column:
        def place(step: Column, i: Column) -> Column:
            end = block["at"] + _total(F.slice(block["steps"], 1, i + 1))
            return F.struct((end - F.length(step["found"])).alias("start"), end.alias("end"), step["found"].alias("found"))

        return F.transform(block["steps"], place)

    spans = F.flatten(F.transform(_once(_once(steps, summed), started), placed))
    return F.filter(spans, lambda span: span["found"].isNotNull())  # the last step is the text after all matches


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _with_contexts(pieces: Column, spans: Column, seed: bool) -> Column:
    """Each span's hashed identifier, and the hashed patterns that it stands in: the word before and the word after.

    ``pieces`` is the text cut every ``PIECE`` characters, so that a place in a long text is found at once.
    """

    def part(start: Column, length: Column) -> Column:
        piece = F.floor(start / PIECE).cast("int")
        return F.substr(F.concat_ws("", F.get(pieces, piece), F.get(pieces, piece + 1)), start - piece * PIECE + 1, length)

    def context(span: Column) -> Column:
        first = F.greatest(span["start"] - NEAR, F.lit(0))
        before = F.regexp_extract(part(first, span["start"] - first), r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
        after = F.regexp_extract(part(span["end"], F.lit(NEAR)), r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)", 1)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(seed).alias("seed"),
            F.xxhash64(F.lower(span["found"])).alias("found"),
            F.array(F.xxhash64(F.lit("before"), F.lower(before)), F.xxhash64(F.lit("after"), F.lower(after))).alias("patterns"),
        )

    return F.transform(spans, context)


def rule_spans(text: Column, kind: str) -> Column:
    """The valid matches of one rule."""
    valid = F.filter(matches(text, RULES[kind]), lambda span: _valid(kind, span["found"]))
    spans = F.transform(valid, lambda span: span.withField("kind", F.lit(kind)))
    likely = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
    return F.when(likely, spans).otherwise(F.array().cast(SPANS))


def find_by_rules(docs: DataFrame) -> DataFrame:
    """What the rules find in each text, and all that may be identifiers with their contexts."""
    text = F.col("text")
    found = docs.select("doc_id", "text", same_row(F.col("doc_id"), text).alias("row"))
    for kind in RULES:
        found = found.withColumn(kind, rule_spans(text, kind))
    found = found.withColumn("base", F.concat(*RULES))
    found = found.withColumn(
        "blocks",
        F.transform(
            _blocks(F.col("base")),
            lambda b: F.struct(F.array_min(b["start"]).alias("start"), F.array_max(b["end"]).alias("end"), b.alias("spans")),
        ),
    ).withColumn("pieces", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    others = F.filter(
        matches(text, CANDIDATE),
        lambda c: ~F.exists("blocks", lambda b: overlap(b, c) & F.exists(b["spans"], lambda span: overlap(span, c))),
    )
    return found.select(
        "doc_id", "row", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in RULES],
        _span_text(F.col("base")).alias("spans"),
        F.concat(_with_contexts(F.col("pieces"), F.col("base"), True), _with_contexts(F.col("pieces"), others, False)).alias("entities"),
    )


def discovered(entities: DataFrame) -> DataFrame:
    """Hashed identifiers that no rule knows but whose contexts are those of personal data.

    Seeds, the rules' findings, have a score of 1. In each round a pattern gets
    the mean score of the different identifiers it has met, and every other
    identifier the mean of its patterns, or the best of them if that one is sure
    by itself: a telling word before an identifier counts, whatever follows.
    Patterns with fewer than five identifiers have no score and are left out.
    """
    links = entities.select("found", "seed", F.explode("patterns").alias("pattern"))
    links = stored(links.groupBy("pattern", "found").agg(F.max("seed").alias("seed")))
    scores = links.select("pattern", "found", F.col("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        trust = scores.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("met"))
        trust = trust.filter(F.col("met") >= SUPPORT)
        # Another key than the grouping's: the join then shuffles anew, and Spark can split a frequent pattern.
        trust = trust.select(F.xxhash64("pattern").alias("key"), "trust")
        rated = links.withColumn("key", F.xxhash64("pattern")).join(trust, "key", "left")
        means = rated.groupBy("found").agg(
            F.when(F.max("seed"), 1.0).when(F.max("trust") >= SURE, F.max("trust")).otherwise(F.coalesce(F.avg("trust"), F.lit(0.0))).alias("score"),
            F.max("seed").alias("known"),
        )
        means = stored(means)
        scores = links.select("pattern", "found").join(means.select("found", "score"), "found")
    return means.filter(~F.col("known") & (F.col("score") >= SURE)).select("found")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns doc_id, the number of findings by rule (n_email, n_ip, n_card,
    n_phone), base_sha256 (of the rules' spans) and spans: kind:start:end in
    code points, by kind and start. Identifiers known only by their contexts
    follow with the kind ``context``. A null text is an empty one, without
    findings. Rows equal in id and text get the same answer.
    """
    found = stored(find_by_rules(id_and_text(docs, id_col, text_col)))
    entities = found.select("row", F.explode("entities").alias("e")).select("row", "e.*")
    more = entities.filter("not seed").join(discovered(entities), "found").select(
        "row", F.struct(F.lit("context").alias("kind"), "start", "end").alias("span")
    )
    more = more.groupBy("row").agg(_span_text(F.sort_array(F.collect_set("span"))).alias("more"))
    spans = F.concat_ws(",", F.when(F.col("spans") != "", F.col("spans")), "more")
    return found.join(more, "row", "left").select(
        "doc_id", *[f"n_{kind}" for kind in RULES], F.sha2("spans", 256).alias("base_sha256"), spans.alias("spans")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read_documents(spark, folder))
