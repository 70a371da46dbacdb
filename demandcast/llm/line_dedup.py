"""Line de-duplication: drop lines that repeat an earlier line, exactly or but for a few edits.

Two lines are near copies if a few insertions, deletions or substitutions turn one into the other:
one edit below 40 characters, and one more each time the length of the shorter line doubles.  A line
goes if an earlier one is a near copy of it, also if that one goes itself: of three lines that are one
edit apart from each to the next, only the first stays.

One edit leaves at least one of a line's two halves as it was.  So each short line is filed under both
halves together with its length, and probes the halves of lines of its own length and of those one
character shorter.

In longer lines, k edits leave one of k + 1 segments as it was, moved by as many characters as there
are edits on either side of it.  Lines that share a segment are candidates.  Each is compared with the
earliest line of every segment first, which settles whole groups of copies in linear work; only lines
that no such comparison drops are then compared with all others under their segments, after a look at
lengths and at marks of the characters that stand side by side.

Candidates are verified with a banded edit distance: a bit-parallel one for short lines, and Spark's
own for longer ones, where it takes a fraction of the time.

The shuffles carry hashes; texts are only read again for the lines that met another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from demandcast.llm.tables import corpus_table, join_few, stored

MAX_EDITS = 1
#: Length from which lines may differ by an edit; below it, only exact repeats count.
MIN_CHARS = 10
#: Length from which lines may differ by two edits.
LONG_CHARS = 40
#: Lines under one half, up to which all pairs are compared.  Larger groups are split further.
PAIRED_LINES = 32
#: Longer lines under one segment that one task compares with the others there.
GROUP_LINES = 256
#: Edits allowed in the longest text that fits a column.
MOST_EDITS = 27
#: Columns of the marks that tell most pairs of lines apart.
MARKS = ("m0", "m1", "m2", "m3")
#: Lines that a task hashes at once.
LINES_AT_ONCE = 1000
#: An odd number, whose powers weigh the characters of a segment.
HASH_BASE = 0x9E3779B97F4A7C15


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def edit_distance_within(one: Column, other: Column, edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``edits`` (1 to 20).

    Only the diagonals within ``edits`` of the main one are kept, as the bits of one number per
    column of the distance matrix: whether a cell is one more (vp) or one less (vn) than that
    above it.  Shifting the number by one bit moves the band down along the diagonal.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    a = F.split(F.when(F.length(one) >= F.length(other), one).otherwise(other), "")
    b = F.split(F.when(F.length(one) >= F.length(other), other).otherwise(one), "")

    def flip(x: Column) -> Column:
        return F.bitwise_not(x).bitwiseAND(F.lit(full))

    def distance(longer: Column, shorter: Column) -> Column:
        rows = F.size(longer)

        def step(state: Column, j: Column) -> Column:
            char = F.get(shorter, j)
            equal = sum((F.when(F.get(longer, F.when(j + (p - edits) >= 0, j + (p - edits)).otherwise(-1)) == char, 1 << p).otherwise(0)
                         for p in range(width)), F.lit(0))
            vp, vn = state["vp"], state["vn"]

            def with_equal(eq: Column) -> Column:
                d0 = ((eq.bitwiseAND(vp) + vp).bitwiseXOR(vp)).bitwiseOR(eq).bitwiseOR(vn).bitwiseAND(F.lit(full))
                return _let(d0, with_diagonal)

            def with_diagonal(d0: Column) -> Column:
                hp = vn.bitwiseOR(flip(d0.bitwiseOR(vp)))
                return _let(F.struct(d0.alias("d0"), hp.alias("hp"), d0.bitwiseAND(vp).alias("hn")), with_horizontal)

            def with_horizontal(h: Column) -> Column:
                down = F.shiftright(h["d0"], 1)
                # Along the band's last diagonal first, then along the matrix's last row.
                last_row = F.call_function("shiftright", F.lit(1 << (width - 1)), F.greatest(j - (rows - edits) + 1, F.lit(0)))
                change = F.when(j < rows - edits, F.when(h["d0"].bitwiseAND(F.lit(1 << (width - 1))) == 0, 1).otherwise(0)).otherwise(
                    F.when(h["hp"].bitwiseAND(last_row) != 0, 1).otherwise(0) - F.when(h["hn"].bitwiseAND(last_row) != 0, 1).otherwise(0))
                return F.struct(h["hn"].bitwiseOR(flip(down.bitwiseOR(h["hp"]))).alias("vp"),
                                down.bitwiseAND(h["hp"]).alias("vn"), (state["distance"] + change).alias("distance"))

            return _let(equal, with_equal)

        start = F.struct(F.lit(((1 << (edits + 1)) - 1) << edits).alias("vp"), F.lit(0).alias("vn"), F.lit(edits).alias("distance"))
        return F.aggregate(F.sequence(F.lit(0), F.size(shorter) - 1), start, step, lambda state: state["distance"])

    gap = F.abs(F.length(one) - F.length(other))
    short = F.least(F.length(one), F.length(other)) <= edits
    # The band needs more characters than edits; shorter strings are within reach or empty.
    return F.when(gap > edits, False).when(short, F.levenshtein(one, other) <= edits).otherwise(
        _let(F.struct(a.alias("a"), b.alias("b")), lambda x: distance(x["a"], x["b"])) <= edits)


def _hash(text: Column) -> Column:
    """A 128-bit key of a string."""
    return F.unhex(F.md5(text))


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line): the lines of each document that aren't empty, without outer spaces; repeats stay."""
    return (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                        F.explode(F.split(F.col(text_col).cast("string"), "\n")).alias("line"))
            .select("id", F.trim("line").alias("line")).where(F.col("line") != ""))


def _halves(line: Column) -> list[Column]:
    """Keys of a line: two it is filed under, then two to look up; left halves come first.

    A line of n characters is filed with its first n // 2 characters and with the rest.  In a line
    one character longer, the same characters still stand at the start, or at the end.
    """
    n = F.length(line)
    half, shorter = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return [F.xxhash64(n, F.lit(0), F.substring(line, F.lit(1), half)), F.xxhash64(n, F.lit(1), F.substring(line, half + 1, n)),
            F.xxhash64(n - 1, F.lit(0), F.substring(line, F.lit(1), shorter)), F.xxhash64(n - 1, F.lit(1), F.substring(line, shorter + 2, n))]


def allowed_edits(n: Column) -> Column:
    """Edits by which near copies may differ if the shorter has ``n`` characters."""
    return F.length(F.bin(F.floor(n / (LONG_CHARS // 2)).cast("long")))


def _segments(edits: int, barely: bool) -> np.ndarray:
    """(tag, begin, size, own) of the segments of lines that allow ``edits`` edits.

    Segments depend on the allowed edits k only, not on the line's length: those of the first half are
    counted from the line's start, the others (begin < 0) from its end.  Some intact segment i has i
    edits before it and k - i at most behind it, so it has moved by no more than that from the nearer
    end.  A line is filed under its own segments and looks up the moved ones.  Lines barely long enough
    for k edits also look up shorter ones that allow one edit less.
    """
    def of_class(k: int, own: bool) -> list[tuple[int, int, int, bool]]:
        size = (LONG_CHARS // 4 << k) // (k + 1)
        return [(k * 32 + i, (i * size if i <= k - i else -(k + 1 - i) * size) + moved, size, own and moved == 0)
                for i in range(k + 1) for moved in range(-min(i, k - i), min(i, k - i) + 1)]

    return np.array(of_class(edits, True) + (of_class(edits - 1, False) if barely and edits > 2 else []))


def _code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all ``lines``, end to end, and where each line's begin."""
    texts = [line.decode("utf-8", "replace") for line in lines.cast(pa.binary()).to_pylist()]
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64), begins


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2 ** bits powers of HASH_BASE, and of its inverse modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))


def _hashed_segments(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each segment of each line: the line's index, the segment's key, and whether it is filed there.

    The hash of a segment is the difference of two prefix sums, so it costs the same at any length.
    """
    codes, begins = _code_points(lines)
    powers, inverse = _powers(len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    n = np.diff(begins)
    edits, fewer = (np.frexp(x // (LONG_CHARS // 2))[1] for x in (n, n - np.frexp(n // (LONG_CHARS // 2))[1] + 1))
    found = []
    for kind in np.unique(2 * edits + (fewer < edits)).tolist():
        rows = np.flatnonzero(2 * edits + (fewer < edits) == kind)
        tag, begin, size, own = _segments(kind // 2, bool(kind % 2)).T
        start = begins[rows, None] + np.where(begin >= 0, begin, n[rows, None] + begin)
        # A moved segment may end behind the line.
        stop = np.minimum(start + size, begins[rows + 1, None])
        key = _mixed((sums[stop] - sums[start]) * inverse[start] + _mixed(tag.astype(np.uint64)))
        found.append((np.repeat(rows, len(tag)), key.ravel().view(np.int64), np.tile(own.astype(bool), len(rows))))
    return tuple(map(np.concatenate, zip(*found)))


def _segment_keys(lines: DataFrame) -> DataFrame:
    """The other columns of ``lines`` once for each segment of ``line``, with key, and own if filed there.

    Lines must have LONG_CHARS characters or more.
    """
    carried = [c for c in lines.columns if c != "line"]
    schema = StructType([*[lines.schema[c] for c in carried], StructField("key", LongType()), StructField("own", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, LINES_AT_ONCE):
                part = batch.slice(begin, LINES_AT_ONCE)
                rows, key, own = _hashed_segments(part.column("line"))
                yield pa.RecordBatch.from_arrays([*[part.column(c).take(pa.array(rows)) for c in carried], pa.array(key), pa.array(own)], schema.names)

    return lines.mapInArrow(run, schema)


def _pair_marks(lines: DataFrame) -> DataFrame:
    """``lines`` with marks: for 256 classes of neighbouring characters, whether a line holds an odd number.

    An edit touches two such pairs in the one line and two in the other at most, so the marks of near
    copies differ in four bits for each edit.
    """
    schema = StructType([*lines.schema.fields, *[StructField(m, LongType()) for m in MARKS]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, LINES_AT_ONCE):
                part = batch.slice(begin, LINES_AT_ONCE)
                codes, begins = _code_points(part.column("line"))
                row = np.repeat(np.arange(part.num_rows), np.diff(begins))
                inner = row[1:] == row[:-1]
                kind = (_mixed(codes[:-1] * np.uint64(1 << 21) + codes[1:]) >> np.uint64(56)).astype(np.int64)
                odd = np.bincount((row[:-1] * 256 + kind)[inner], minlength=part.num_rows * 256) % 2
                marks = np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(marks[:, i].copy()) for i in range(4)]], schema.names)

    return lines.mapInArrow(run, schema)


def _may_be_near(one: Column, other: Column) -> Column:
    """Whether the lengths (n, edits) and marks of two lines allow them to be near copies."""
    edits = F.least(one["edits"], other["edits"])
    apart = reduce(lambda x, y: x + y, [F.bit_count(one[m].bitwiseXOR(other[m])) for m in MARKS])
    return (F.abs(one["n"] - other["n"]) <= edits) & (apart <= 4 * edits)


def lines_with_common_segments(lines: DataFrame) -> DataFrame:
    """(key, line_key, first_id): long ones of ``lines`` (id, line) that share a segment, by its key."""
    lines = lines.where(F.length("line") >= LONG_CHARS)
    # Exact copies share all segments.  The bits of a line's hash and their complements, joined by "or",
    # are 31 ones if all lines under a key are equal, and more otherwise.
    h = F.hash("line").bitwiseAND(F.lit((1 << 31) - 1)).cast("long")
    filed = _segment_keys(lines.select(h.bitwiseOR(F.shiftleft(h.bitwiseXOR(F.lit((1 << 31) - 1)), 31)).alias("bits"), "line"))
    seen = filed.groupBy("key").agg(F.bit_or(F.when(F.col("own"), F.col("bits").bitwiseOR(F.lit(1 << 62))).otherwise(F.col("bits"))).alias("bits"))
    shared = stored(seen.where((F.col("bits") >= 1 << 62) & (F.bit_count("bits") > 32)).select("key"), "segments")
    met = join_few(_segment_keys(lines.select(_hash(F.col("line")).alias("line_key"), "id", "line")), shared, "key")
    return stored(met.groupBy("key", "line_key").agg(F.min("id").alias("first_id")), "met-long")


def near_long_lines(met: DataFrame, texts: DataFrame) -> DataFrame:
    """(line_key): the lines of ``met`` that are near copies of an earlier one; ``texts`` has them all."""
    # Fixed numbers of tasks, as the rows are few and small for the work that they cause.
    n_tasks = int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.col("later.line_key").alias("later"), F.col("earlier.line_key").alias("earlier"))
        both = pairs.repartition(n_tasks, "earlier").distinct()
        for line, text in (("earlier", "a"), ("later", "b")):
            known = texts.select(F.col("line_key").alias(line), F.col("line").alias(text))
            both = both.repartition(n_tasks, line).join(known.repartition(n_tasks, line), line)
        edits = allowed_edits(F.least(F.length("a"), F.length("b")))
        return both.where(F.call_function("levenshtein", F.col("a"), F.col("b"), edits) >= 0).select(F.col("later").alias("line_key")).distinct()

    n = F.length("line")
    figures = _pair_marks(texts.where(n >= LONG_CHARS)).select("line_key", n.alias("n"), allowed_edits(n).alias("edits"), *MARKS)
    # The order of these structs is that of the lines.
    met = stored(met.join(figures, "line_key").select("key", F.struct("first_id", "line_key", "n", "edits", *MARKS).alias("line")), "candidates")
    candidate = _may_be_near(F.col("earlier"), F.col("later")) & (F.col("earlier") < F.col("later"))
    later = met.withColumnRenamed("line", "later")
    groups = met.groupBy("key").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n_lines"), F.ceil(F.count(F.lit(1)) / GROUP_LINES).cast("int").alias("parts"))
    near = stored(verified(later.join(groups.withColumnRenamed("first", "earlier"), "key").where(candidate)), "near-first")

    # Groups of two are settled.  The open lines of a large group are dealt over several tasks, each
    # with all earlier lines.
    groups = groups.where("n_lines > 2")
    rest = later.join(near, F.col("later.line_key") == near["line_key"], "left_anti").join(groups, "key").select(
        "key", F.pmod(F.hash("later.line_key"), "parts").alias("part"), "later")
    others = met.withColumnRenamed("line", "earlier").join(groups, "key").where("earlier != first").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "earlier")
    rest, others = (side.repartition(n_tasks, "key", "part") for side in (rest, others))
    return near.union(verified(rest.join(others.hint("merge"), ["key", "part"]).where(candidate)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(line_key, first_id, near): lines of ``docs`` that are repeated, by the hash of the line.

    ``first_id`` is the least document id that holds the line.  ``near`` is true if an earlier
    line is a near copy, so that the line isn't wanted even there.  A line is earlier if its
    first id is less, or, in the same document, its hash.
    """
    all_lines = lines_of(docs, id_col, text_col)
    keyed = all_lines.select(_hash(F.col("line")).alias("line_key"), "id",
                             *[F.when(F.length("line").between(MIN_CHARS, LONG_CHARS), key).alias(f"k{i}") for i, key in enumerate(_halves(F.col("line")))])
    firsts = stored(keyed.groupBy("line_key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                                  *[F.min(f"k{i}").alias(f"k{i}") for i in range(4)]), "lines")

    filed = firsts.select("line_key", "first_id", F.inline(F.array(*[
        F.struct(F.col(f"k{i}").alias("key"), F.lit(i < 2).alias("own"), F.lit(i % 2).alias("side")) for i in range(4)]))).where("key is not null")
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.count_if("own").alias("n_own")).where("n > 1 and n_own > 0")
    shared = stored(shared.select("key", "n"), "halves")
    met = stored(join_few(filed, shared, "key"), "met")

    # Small groups: every pair of which one line at least is filed there.
    member = F.struct("first_id", "line_key", "own")
    group = met.where(F.col("n") <= PAIRED_LINES).groupBy("key").agg(F.array_sort(F.collect_list(member)).alias("g"))
    pairs = F.flatten(F.transform("g", lambda x, i: F.transform(
        F.filter(F.slice("g", i + 2, F.size("g")), lambda y: x["own"] | y["own"]),
        lambda y: F.struct(x["line_key"].alias("earlier"), y["line_key"].alias("later")))))
    small = group.select(F.inline(pairs))

    # Large groups: lines within one edit are equal once the right character is left out.
    large = met.where(F.col("n") > PAIRED_LINES).select("line_key", "first_id", "key", "own", "side")
    met_long = lines_with_common_segments(all_lines)
    wanted = stored(met.select("line_key").union(met_long.select("line_key")).distinct(), "met-lines")
    texts = stored(join_few(all_lines.select(_hash(F.col("line")).alias("line_key"), "line"), wanted, "line_key")
                   .groupBy("line_key").agg(F.first("line").alias("line")), "line-texts")
    n, line = F.length("line"), F.col("line")
    half = F.floor(F.when(F.col("own"), n).otherwise(n - 1) / 2).cast("int")
    rest_from = F.when(F.col("side") == 0, half + 1).otherwise(1)
    rest_to = F.when(F.col("side") == 0, n).otherwise(F.when(F.col("own"), half).otherwise(half + 1))
    cut = F.transform(F.sequence(rest_from, rest_to), lambda i: F.struct(
        F.when(F.col("own"), i).otherwise(0).alias("at"),
        F.xxhash64(F.substring(line, F.lit(1), i - 1), F.lit("|"), F.substring(line, i + 1, n)).alias("rest")))
    # A filed line without a cut meets the longer lines that have one character more.
    whole = F.transform(F.sequence(rest_from, rest_to + 1), lambda i: F.struct(
        F.lit(0).alias("at"), F.xxhash64(F.substring(line, F.lit(1), i - 1), F.lit("|"), F.substring(line, i, n)).alias("rest")))
    parts = (large.join(texts, "line_key")
             .select("line_key", "first_id", "own", F.inline(F.when(F.col("own"), F.concat(cut, whole)).otherwise(cut))))
    order = F.struct("first_id", "line_key")
    least = parts.groupBy("at", "rest").agg(F.min(order).alias("low"), F.max(order).alias("high"),
                                            F.min(F.when(F.col("own"), order)).alias("filed"))
    least = least.where("low < high and filed is not null")
    linked = parts.join(least, ["at", "rest"])
    # At 0 a single filed line meets longer ones; elsewhere all lines are within one edit.
    centre = F.when(F.col("at") == 0, F.col("filed")).otherwise(F.col("low"))
    large_pairs = (linked.where(order != centre)
                   .select(F.least(order, centre)["line_key"].alias("earlier"), F.greatest(order, centre)["line_key"].alias("later")))

    candidates = small.union(large_pairs).distinct()
    both = (candidates.join(texts.select(F.col("line_key").alias("earlier"), F.col("line").alias("a")), "earlier")
            .join(texts.select(F.col("line_key").alias("later"), F.col("line").alias("b")), "later"))
    near = both.where(edit_distance_within(F.col("a"), F.col("b"), MAX_EDITS)).select(F.col("later").alias("line_key"))
    near = near.union(near_long_lines(met_long, texts)).distinct()
    return (firsts.join(near.withColumn("near", F.lit(True)), "line_key", "left").where("near or last_id > first_id")
            .select("line_key", "first_id", F.coalesce("near", F.lit(False)).alias("near")))


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, exact, near): hashes of the lines that each document should lose, by kind.

    Documents that lose no line to another are left out.
    """
    repeats = stored(repeated_lines(docs, id_col, text_col), "repeats")
    held = lines_of(docs, id_col, text_col).select("id", _hash(F.col("line")).alias("line_key"))
    lost = join_few(held, repeats, "line_key").where("near or id > first_id").groupBy("id").agg(
        F.collect_set(F.when(~F.col("near"), F.col("line_key"))).alias("exact"),
        F.collect_set(F.when(F.col("near"), F.col("line_key"))).alias("near"))
    return stored(lost, "lost")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, result) for every row of ``docs``: its columns, and its text without repeated lines.

    ``result`` holds ``text``, ``n_lines``, ``n_repeated`` (exact copies of lines of documents with
    lesser ids, and of earlier lines of the text itself) and ``n_near`` (near copies of an earlier
    line).  Lines are compared without outer spaces.  Empty lines stay, as do line breaks between
    kept lines.  Rows that repeat an id count as one document.  Null texts have no lines and stay null.
    """
    lost = mark_repeats(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n").alias("lines"))
    none = F.array().cast("array<binary>")
    rows = rows.join(lost, "id", "left").withColumns({"exact": F.coalesce("exact", none), "near": F.coalesce("near", none),
                                                      "trimmed": F.transform("lines", lambda x: F.trim(x))})
    judged = F.transform("lines", lambda x, i: F.struct(
        x.alias("line"), F.when(F.trim(x) == "", 0)
        .when(F.array_contains("near", _hash(F.trim(x))), 2)
        .when(F.array_contains("exact", _hash(F.trim(x))), 1)
        .when(F.array_position("trimmed", F.get("trimmed", i)) <= i, 1).otherwise(0).alias("why")))
    rows = rows.withColumn("judged", judged)
    text = F.array_join(F.transform(F.filter("judged", lambda x: x["why"] == 0), lambda x: x["line"]), "\n")
    return rows.select("row", F.struct(
        F.when(F.col(f"row.`{text_col}`").isNotNull(), text).alias("text"),
        F.when(F.col(f"row.`{text_col}`").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.size(F.filter("judged", lambda x: x["why"] == 1)).alias("n_repeated"),
        F.size(F.filter("judged", lambda x: x["why"] == 2)).alias("n_near")).alias("result"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many repeat others, and a digest of the text that is left."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = drop_repeated_lines(docs)
    return found.select("row.doc_id", "result.n_lines", "result.n_repeated", "result.n_near",
                        F.length(F.coalesce("result.text", F.lit(""))).alias("kept_chars"),
                        F.sha2(F.coalesce("result.text", F.lit("")), 256).alias("kept_sha256"))
