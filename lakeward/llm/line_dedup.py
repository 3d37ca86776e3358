"""Repeated passages of lines, found by content-defined chunks.

A hash rolls over the hashes of the lines, and its smallest value within reach
of a passage sets a boundary. The boundaries thus depend on the lines around
them alone, and text put in before a passage doesn't shift them. A passage that
stands in two places has a boundary in common there, so only the chunks at
boundaries that occur more than once are compared as wholes.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.frames import packed, read_documents, same_row, stored

#: Passages with so many words are removed when they stand elsewhere already.
PASSAGE_WORDS = 50
#: The rolling hash covers the lines that hold so many words, so that each passage holds it whole at least once.
ROLLING_WORDS = 25
#: Near copies share so many percent of their shingles, which have so many words.
NEAR_PERCENT, SHINGLE_WORDS = 80, 5
BLANKS = " \t\n\x0b\x0c\r"
#: A line break before a line with words. Blank lines thus belong to the line before them.
BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times in an expression."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    """The lines with words, each with the blank lines after it. Only the first may be without words."""
    return F.split(text, BREAK)


def _bare(line: Column) -> Column:
    return F.rtrim(line, F.lit(BLANKS))


def chunks(text: Column) -> Column:
    """The shortest runs of lines with enough words for a passage: an array of (k, n, hash, boundary, at).

    The ``boundary`` of a chunk is the smallest rolling hash in it, and ``at``
    the line where that starts. Around each boundary, one chunk starts at each
    line ``k`` and one ends at each, where there are enough words. So a passage
    has the same boundaries and chunks wherever it stands, and they cover it
    whole, up to its first and last line.
    """

    def reach(words: Column, least: int = PASSAGE_WORDS) -> Column:
        """How many of these lines it takes, or null if there are too few words."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))

        def step(have: Column, more: Column) -> Column:
            longer = F.struct((have["n"] + 1).alias("n"), (have["words"] + more).alias("words"))
            return F.when(have["words"] >= least, have).otherwise(longer)

        return F.aggregate(words, start, step, lambda have: F.when(have["words"] >= least, have["n"]))

    def rolling(words: Column, hashes: Column) -> Column:
        """The rolling hash at each line, and the number of lines that it covers there."""

        def at(k: Column) -> Column:
            return _let(reach(F.slice(words, k + 1, ROLLING_WORDS), ROLLING_WORDS), lambda n: F.struct(
                F.xxhash64(F.slice(hashes, k + 1, n)).alias("hash"), n.alias("n")))

        return F.transform(F.sequence(F.lit(0), F.size(words) - 1), at)

    def boundary(rolled: Column, run: Column) -> Column:
        """The smallest rolling hash that lies in the run, the first of equal ones."""
        inside = F.slice(rolled, run["k"] + 1, run["n"])
        return F.array_min(F.transform(inside, lambda r, i: F.when(
            i + r["n"] <= run["n"], F.struct(r["hash"].alias("hash"), (run["k"] + i).alias("at")))))

    def runs(words: Column) -> Column:
        # Every line has a word, so no chunk has more lines than a passage has words.
        places = F.sequence(F.lit(0), F.size(words) - 1)
        ahead = F.transform(places, lambda k: F.struct(k.alias("k"), reach(F.slice(words, k + 1, PASSAGE_WORDS)).alias("n")))

        def back(end: Column) -> Column:
            first = F.greatest(end - (PASSAGE_WORDS - 1), F.lit(0))
            n = reach(F.reverse(F.slice(words, first + 1, end - first + 1)))
            return F.struct((end - n + 1).alias("k"), n.alias("n"))

        both = F.array_distinct(F.concat(ahead, F.transform(places, back)))
        return F.filter(both, lambda run: run["n"].isNotNull() & (F.get(words, run["k"]) > 0))

    def hashed(lines: Column) -> Column:
        words = F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]++")))
        hashes = F.transform(lines, lambda line: F.xxhash64(_bare(line)))

        def described(h: Column, w: Column, rolled: Column) -> Column:
            return F.transform(runs(w), lambda run: _let(boundary(rolled, run), lambda b: F.struct(
                run["k"].alias("k"), run["n"].alias("n"), F.xxhash64(F.slice(h, run["k"] + 1, run["n"])).alias("hash"),
                b["hash"].alias("boundary"), b["at"].alias("at"))))

        return _let(hashes, lambda h: _let(words, lambda w: _let(rolling(w, h), lambda rolled: described(h, w, rolled))))

    return _let(_lines(text), hashed)


def _at_repeated_boundaries(found: DataFrame) -> DataFrame:
    """The chunks whose boundary stands in several places. No other chunk can occur twice."""
    place = F.struct("key", "at")
    groups = found.groupBy("boundary").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    # Another key than the grouping's: the join then shuffles anew, and Spark can split the chunks of a frequent boundary.
    groups = groups.select(F.xxhash64("boundary").alias("met"))
    return found.withColumn("met", F.xxhash64("boundary")).join(groups, "met", "left_semi").drop("met", "boundary", "at")


def _repeats(found: DataFrame) -> DataFrame:
    """Each line k of a repeated chunk, with the line that it repeats: columns key, k, stays and at."""
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key", "k")
    groups = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    # Another key than the grouping's: the join then shuffles anew, and Spark can split the places of a frequent chunk.
    groups = groups.select(
        F.xxhash64("hash").alias("met"), F.col("hash").alias("of"), F.col("first.key").alias("stays"), F.col("first.k").alias("at")
    )
    found = found.select("key", "k", "n", "hash", F.xxhash64("hash").alias("h"))
    copies = found.join(groups, (found["h"] == groups["met"]) & (found["hash"] == groups["of"]))
    # A chunk that overlaps the one that stays is a part of it.
    copies = copies.filter("key != stays or k >= at + n")
    copies = copies.groupBy("key", "stays", (F.col("k") - F.col("at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("k", F.col("k") + F.col("n") - 1)))).alias("ks")
    )
    return stored(copies.select("key", "stays", "shift", F.explode("ks").alias("k")).select(
        "key", "k", "stays", (F.col("k") - F.col("shift")).alias("at")))


def _shingles(text: Column) -> Column:
    """The hashes of all different runs of five words, or of all words if they are fewer."""
    plain = F.trim(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(BLANKS))
    words = F.transform(F.split(plain, r"[\x20\x09-\x0D]++"), lambda word: F.xxhash64(word))

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))

    return _let(words, runs)


def _near_copies(keyed: DataFrame, copies: DataFrame) -> DataFrame:
    """The keys of documents that are near copies of one whose lines they repeat."""
    pairs = stored(copies.filter("key != stays").select("key", "stays").distinct())
    met = pairs.select("key").union(pairs.select("stays")).distinct()
    sets = keyed.select("key", "text").join(met, "key").select("key", _shingles(F.col("text")).alias("set"))
    sets = stored(sets.withColumn("size", F.size("set")))
    # Sets of very different sizes can't be near copies, so a long document isn't sent to all that repeat a part of it.
    sizes = sets.select("key", "size").distinct()
    first = sizes.select(F.col("key").alias("stays"), F.col("size").alias("other"))
    pairs = pairs.join(first, "stays").join(sizes, "key")
    pairs = pairs.filter(100 * F.least("size", "other") >= NEAR_PERCENT * F.greatest("size", "other")).select("key", "stays")
    others = sets.select(F.col("key").alias("stays"), F.col("set").alias("other"))
    both = pairs.join(others, "stays").join(sets.select("key", "set"), "key")
    shared = F.size(F.array_intersect("set", "other"))
    return stored(both.filter(100 * shared >= NEAR_PERCENT * (F.size("set") + F.size("other") - shared)).select("key").distinct())


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_near_copies: bool = False
) -> DataFrame:
    """The documents without passages of lines that stand elsewhere already.

    A passage is a run of whole lines with at least 50 words together. Lines
    are equal up to blanks at their end, and blank lines go with the line before
    them. Of equal passages, the one in the smallest doc_id (null last), and
    there the first, stays. The columns are those of ``docs``, the text without
    the removed passages, after ``removed_lines``, the number of lines taken
    out. Null texts stay null. Rows equal in id and text count as one document
    and are changed alike.

    Of a near copy, only the few changed lines would be left. With
    ``drop_near_copies``, documents that share 80 % of their five-word shingles
    with an earlier one whose passages they repeat are left out, and what only
    they held before others stays in those.
    """
    keyed = packed(docs, id_col, text_col).withColumn("key", F.xxhash64(same_row(F.col("doc_id"), F.col("text"))))
    found = stored(_at_repeated_boundaries(stored(keyed.select("doc_id", "key", F.inline(chunks(F.col("text")))))))
    copies = _repeats(found)
    if drop_near_copies:
        near = _near_copies(keyed, copies)
        copies = _repeats(found.join(near, "key", "left_anti"))
    # The bytes of each repeated line, from the place where it stays.
    wanted = copies.groupBy("stays").agg(F.collect_set("at").alias("wanted"))
    texts = keyed.select("key", "text").join(wanted, F.col("key") == F.col("stays")).dropDuplicates(["key"])
    texts = texts.select("stays", "wanted", _lines(F.col("text")).alias("lines")).select("stays", F.explode(
        F.transform("wanted", lambda at: F.struct(at.alias("at"), _bare(F.get("lines", at)).alias("line")))).alias("w"))
    texts = texts.select(F.xxhash64("stays", "w.at").alias("h"), "w.line")
    gone = copies.select("key", "k", F.xxhash64("stays", "at").alias("h")).join(texts, "h")
    gone = gone.groupBy("key").agg(F.collect_list(F.struct("k", "line")).alias("gone")).withColumn("near", F.lit(False))
    if drop_near_copies:
        gone = gone.unionByName(near.withColumn("near", F.lit(True)), allowMissingColumns=True)

    def left(lines: Column) -> Column:
        """The lines but those that are equal, byte for byte, to the ones they repeat."""
        same = F.transform(F.filter("gone", lambda g: _bare(F.get(lines, g["k"])) == g["line"]), lambda g: g["k"])
        # Blank lines at the start of a text go with its first line.
        same = _let(same, lambda ks: F.when((F.trim(lines[0], F.lit(BLANKS)) == "") & F.array_contains(ks, 1), F.concat(ks, F.array(F.lit(0)))).otherwise(ks))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), same)
        return F.transform(stay, lambda k: F.get(lines, k))

    whole = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    cut = keyed.select("key", "row").join(gone, "key", "left").filter("near is null or not near").withColumn(
        "left", F.when(F.col("gone").isNotNull(), _let(_lines(whole), left))
    )
    text = F.when(F.col("left").isNull(), F.col("row").getField(text_col)).otherwise(F.array_join("left", "\n"))

    def breaks(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))

    lines_left = F.when(F.size("left") > 0, breaks(F.array_join("left", "\n")) + 1).otherwise(0)
    removed = F.when(F.col("left").isNull(), 0).otherwise(breaks(whole) + 1 - lines_left)
    return cut.select(
        removed.alias("removed_lines"),
        *[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns],
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of lines that an earlier document holds."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "removed_lines", "text")
