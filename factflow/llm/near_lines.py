"""Lines that are equal but for a few edits, found without comparing all lines.

A line is a sequence of words, so a changed date, number or name is one edit.
Lines of few words are sequences of characters; those in between are compared
both ways. A fifth of the words may be edited, or a tenth of the characters,
but never more than ``most`` of them.

Of two lines that are ``n`` edits apart, the longer one is cut into n + 1
segments. One of them, the i-th, stands unchanged in the other line, moved by a
few places at most, with i edits before it and the others after it. So lines
look each other up by length, segment and place. An edit changes two of a line's
marks at most, 64 bits that tell which words stand in it an odd number of times.
Lines that meet and have marks that close are compared by a bit-parallel edit
distance in a band around the diagonal; others only share a passage.

A segment that more than GROUP_SIZE lines share, as forms filled in by machine
do, is not expanded into pairs. What lies before and after it is cut up by the
same rule, each with its share of the edits, which parts the group. Where the
parts left open have no more words than edits, all lines of the group are
near-equal by construction, and each is linked to one line only.

Defined cases: a null text has no lines, an empty text one empty line; repeated
rows count as further copies; null doc_ids count as copies but are never the
first; an empty table gives an empty result. Lines too short for an edit are
only equal to themselves. Lines and words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factflow.llm.tables import saved
from factflow.operators.components import connected_components

MAX_EDITS = 2
# A line may have one edit for so many of its words, or characters.
WORDS_AN_EDIT = 5
CHARACTERS_AN_EDIT = 10
# Lines of fewer words are compared by characters too.
FEW_WORDS = 10
GROUP_SIZE = 64


def edits(longer: Column, shorter: Column, most: int = MAX_EDITS) -> Column:
    """Edit distance of two arrays whose sizes differ by at most ``most``; right where it is at most ``most``.

    Column by column of the alignment, bits hold the differences between
    neighbouring cells in the band of ``2 * most + 1`` cells around the
    diagonal (Hyyro, "A Bit-Vector Algorithm for Computing Levenshtein and
    Damerau Edit Distances", 2003).
    """
    width = 2 * most + 1
    full = (1 << width) - 1
    gap = F.size(longer) - F.size(shorter)

    def invert(bits: Column) -> Column:
        return F.bitwise_not(bits).bitwiseAND(F.lit(full))

    def column(state: Column, at: Column) -> Column:
        own = F.get(shorter, at)
        matches = reduce(
            Column.bitwiseOR, [F.when(F.get(longer, at + (b - most)) == own, 1 << b).otherwise(0) for b in range(width)]
        )
        # The formulas name values that later ones use more than once.
        named = F.transform(F.array(F.struct(matches.alias("m"), state["up"].alias("up"), state["down"].alias("down"))), diagonal)
        return F.transform(named, lambda x: following(x, state["edits"]))[0]

    def diagonal(x: Column) -> Column:
        carried = (x["m"].bitwiseAND(x["up"]) + x["up"]).bitwiseXOR(x["up"])
        same = carried.bitwiseOR(x["m"]).bitwiseOR(x["down"]).bitwiseAND(F.lit(full))
        return F.struct(same.alias("same"), x["up"].alias("up"), x["down"].alias("down"))

    def following(x: Column, so_far: Column) -> Column:
        right = x["down"].bitwiseOR(invert(x["same"].bitwiseOR(x["up"])))
        left = x["same"].bitwiseAND(x["up"])
        moved = F.shiftright(x["same"], 1)
        step = F.when(F.getbit(x["same"], F.least(gap + most, F.lit(width - 1))) == 1, 0).otherwise(1)
        return F.struct(
            left.bitwiseOR(invert(moved.bitwiseOR(right))).alias("up"), moved.bitwiseAND(right).alias("down"), (so_far + step).alias("edits")
        )

    start = F.struct(F.lit(full & ~((1 << most) - 1)).alias("up"), F.lit(0).alias("down"), gap.alias("edits"))
    columns = F.when(F.size(shorter) > 0, F.sequence(F.lit(0), F.size(shorter) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(columns, start, column, lambda state: state["edits"])


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, line_id) for every line; line_no counts from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.withColumn("line_id", F.xxhash64("line"))


def allowed(size: Column, most: int) -> Column:
    """The edits that a line of ``size`` units may have."""
    return F.least(F.lit(most), F.floor(size / F.when(F.col("by_words"), WORDS_AN_EDIT).otherwise(CHARACTERS_AN_EDIT)).cast("int"))


def spelled(lines: DataFrame) -> DataFrame:
    """(line_id, by_words, units) with each line's words, characters or both."""
    split = lines.select("line_id", "line", F.array_remove(F.split("line", r"\s+"), "").alias("words"))
    both = F.array(
        F.when(F.size("words") >= WORDS_AN_EDIT, F.struct(F.lit(True).alias("by_words"), F.col("words").alias("units"))),
        F.when(F.size("words") < FEW_WORDS, F.struct(F.lit(False).alias("by_words"), F.split("line", "").alias("units"))),
    )
    return split.select("line_id", F.explode(F.array_compact(both)).alias("s")).select("line_id", "s.by_words", "s.units")


def marks(units: Column) -> Column:
    """64 bits, each of them set if an odd number of the hashes ``units`` fall on it."""
    bits = F.transform(units, lambda unit: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(unit, F.lit(64)).cast("int")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda so_far, bit: so_far.bitwiseXOR(bit))


def sequences(lines: DataFrame) -> DataFrame:
    """(line_id, by_words, units, marks) with the hashes of each line's words, characters or both."""
    hashed = spelled(lines).withColumn("units", F.transform("units", lambda unit: F.xxhash64(unit)))
    return hashed.withColumn("marks", marks(F.col("units")))


def gap(a_low: Column, a_high: Column, b_low: Column, b_high: Column, most: Column) -> Column:
    """An open part of two lines a and b with the edits it may hold; ``excess`` is what it is longer than these."""
    excess = F.greatest(a_high - a_low, b_high - b_low) - most
    named = {"excess": excess, "a_low": a_low, "a_high": a_high, "b_low": b_low, "b_high": b_high, "edits": most}
    return F.struct(*(column.cast("int").alias(name) for name, column in named.items()))


def unmatched(lines: DataFrame, most: int) -> DataFrame:
    """Each line as the shorter one (``is_a``) and the longer one of a pair, for each length the other can have."""
    more, size = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("more"), F.size("units")
    rows = lines.select("*", more).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_a"))
    rows = rows.withColumn("a", F.when(F.col("is_a"), size).otherwise(size - F.col("more")))
    rows = rows.withColumn("edits", allowed(F.col("a"), most)).filter("edits > 0 and more <= edits")
    whole = gap(F.lit(0), F.col("a"), F.lit(0), F.col("a") + F.col("more"), F.col("edits"))
    key = F.xxhash64("by_words", "a", "more").alias("key")
    return rows.select("line_id", "by_words", "units", "marks", "is_a", key, F.array(whole).alias("gaps"))


def places() -> tuple[Column, Column, Column]:
    """Where the i-th segment of the widest gap ``g`` starts in both lines, ``move`` places on in the shorter gap; its length."""
    a, b = F.col("g.a_high") - F.col("g.a_low"), F.col("g.b_high") - F.col("g.b_low")
    low, high = (F.floor(F.greatest(a, b) * (F.col("i") + k) / (F.col("g.edits") + 1)).cast("int") for k in (0, 1))
    a_from = F.col("g.a_low") + low + F.when(a >= b, 0).otherwise(F.col("move"))
    b_from = F.col("g.b_low") + low + F.when(a >= b, F.col("move")).otherwise(0)
    return a_from, b_from, high - low


def matched(rows: DataFrame) -> DataFrame:
    """Rows for each way in which a segment of the widest gap can stand in both lines; ``key`` tells the way and the segment."""
    rows = rows.select("*", F.col("gaps")[0].alias("g")).select("*", F.explode(F.sequence(F.lit(0), F.col("g.edits"))).alias("i"))
    a, b = F.col("g.a_high") - F.col("g.a_low"), F.col("g.b_high") - F.col("g.b_low")
    low, high = (F.floor(F.greatest(a, b) * (F.col("i") + k) / (F.col("g.edits") + 1)).cast("int") for k in (0, 1))
    less, after = F.least(a, b) - F.greatest(a, b), F.col("g.edits") - F.col("i")
    moves = F.sequence(F.greatest(-F.col("i"), less - after), F.least(F.col("i"), less + after))
    # What all moves share is worked out once, before the rows are multiplied.
    rows = rows.select(
        "line_id", "by_words", "marks", "is_a", "key", "gaps", "units", "i", low.alias("low"), (high - low).alias("length"), F.least(a, b).alias("room"),
        F.when(F.col("is_a"), F.col("g.a_low")).otherwise(F.col("g.b_low")).alias("start"), (F.col("is_a") == (a < b)).alias("moves"),
        F.explode(moves).alias("move"),
    )
    place = F.col("low") + F.col("move")
    rows = rows.filter((place >= 0) & (place + F.col("length") <= F.col("room")))
    start = F.col("start") + F.when(F.col("moves"), place).otherwise(F.col("low"))
    segment = F.slice("units", start + 1, F.col("length"))
    return rows.select("line_id", "by_words", "marks", "is_a", F.xxhash64("key", "i", "move", segment).alias("key"), "gaps", "i", "move")


def opened(rows: DataFrame) -> DataFrame:
    """Matched rows with the gaps that are left, the widest first."""
    rows = rows.withColumn("g", F.col("gaps")[0])
    a_from, b_from, length = places()
    before = gap(F.col("g.a_low"), a_from, F.col("g.b_low"), b_from, F.col("i"))
    behind = gap(a_from + length, F.col("g.a_high"), b_from + length, F.col("g.b_high"), F.col("g.edits") - F.col("i"))
    gaps = F.concat(F.array(before, behind), F.slice("gaps", F.lit(2), F.size("gaps")))
    return rows.withColumn("gaps", F.sort_array(F.filter(gaps, lambda g: g["edits"] > 0), asc=False)).drop("g", "i", "move")


def groups(rows: DataFrame) -> DataFrame:
    """(key, n, first_a, first_b) of the keys under which different lines meet."""
    line = F.col("line_id")
    found = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min(line).alias("low"), F.max(line).alias("high"),
        F.min(F.when(F.col("is_a"), line)).alias("first_a"), F.min(F.when(~F.col("is_a"), line)).alias("first_b"),
    )
    return found.filter("low < high and first_a is not null and first_b is not null").drop("low", "high")


def likely_segments(lines: DataFrame, most: int) -> DataFrame:
    """(key, line_id) such that near-equal lines share a key, with few keys a line.

    Lines of about the same length have segments at the same places, counted
    from the nearer end, so that one key serves several lengths.
    """
    an_edit, size = F.when(F.col("by_words"), WORDS_AN_EDIT).otherwise(CHARACTERS_AN_EDIT), F.size("units")
    # The other line may have up to ``most`` units less.
    steps = F.array_distinct(F.transform(F.array(size, size - most), lambda n: F.floor(n / an_edit).cast("int")))
    rows = lines.select("*", F.explode(steps).alias("step")).withColumn("edits", F.least(F.lit(most), F.col("step")))
    rows = rows.filter("edits > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("i"))
    after = F.col("edits") - F.col("i")
    moves = F.sequence(-F.least(F.col("i"), after), F.least(F.col("i"), after))
    width = F.floor(F.col("step") * an_edit / (F.col("edits") + 1)).cast("int")
    start = F.when(F.col("i") <= after, F.col("i") * width).otherwise(size - (after + 1) * width)
    rows = rows.select("*", width.alias("width"), start.alias("start"), F.explode(moves).alias("move"))
    rows = rows.withColumn("start", F.col("start") + F.col("move")).filter((F.col("start") >= 0) & (F.col("start") + F.col("width") <= size))
    return rows.select(F.xxhash64("by_words", "step", "i", F.slice("units", F.col("start") + 1, F.col("width"))).alias("key"), "line_id")


def meeting_lines(lines: DataFrame, most: int) -> DataFrame:
    """(line_id, line) of the different lines that share a segment with another."""
    keys = saved(likely_segments(spelled(lines), most), "line-keys")
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).filter("low < high")
    meeting = saved(keys.join(shared, "key", "left_semi").select("line_id").distinct(), "meeting-line-ids")
    return lines.select("line_id", "line").join(meeting, "line_id", "left_semi").dropDuplicates(["line_id"])


def line_links(lines: DataFrame, most: int = MAX_EDITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links (a, b) between line_ids that connect all near-equal lines."""
    texts = saved(sequences(meeting_lines(lines, most)), "meeting-lines")
    rows, pairs, links = unmatched(texts, most), [], []
    while True:
        rows = saved(matched(rows), "line-segments")
        rows = saved(rows.join(groups(rows), "key"), "line-groups")
        small = rows.filter(F.col("n") <= group_size).select("key", "line_id", "marks", "is_a")
        a, b = small.filter("is_a").alias("a"), small.filter("not is_a").alias("b")
        close = F.bit_count(F.col("a.marks").bitwiseXOR(F.col("b.marks"))) <= 2 * most
        met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.line_id") != F.col("b.line_id")) & close)
        pairs.append(met.select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b")))
        large, closed = opened(rows.filter(F.col("n") > group_size)), F.col("gaps")[0]["excess"] <= 0
        links.append(large.filter(closed).select(F.when(F.col("is_a"), F.col("first_b")).otherwise(F.col("first_a")).alias("a"), F.col("line_id").alias("b")))
        still_open = large.filter(~closed).drop("n", "first_a", "first_b", "marks")
        if still_open.isEmpty():
            return reduce(DataFrame.union, [compared(reduce(DataFrame.union, pairs), texts, most), *links])
        rows = still_open.join(texts, ["line_id", "by_words"])


def compared(pairs: DataFrame, texts: DataFrame, most: int) -> DataFrame:
    """The pairs of lines that are near-equal."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    a = texts.select(F.col("line_id").alias("a"), "by_words", F.col("units").alias("a_units"))
    b = texts.select(F.col("line_id").alias("b"), "by_words", F.col("units").alias("b_units"))
    both = pairs.join(a, "a").join(b, ["b", "by_words"])
    swap = F.size("a_units") < F.size("b_units")
    both = both.select(
        "a", "b", "by_words", F.least(F.size("a_units"), F.size("b_units")).alias("size"),
        F.when(swap, F.col("b_units")).otherwise(F.col("a_units")).alias("longer"),
        F.when(swap, F.col("a_units")).otherwise(F.col("b_units")).alias("shorter"),
    )
    # What both start or end with changes no distance, and leaves little to compare.
    both = turned_rest(turned_rest(both))
    # Each different word that only one line has is an edit at least.
    likely = (F.size("longer") - F.size("shorter") <= most) & (F.size(F.array_except("longer", "shorter")) <= most)
    distance = F.when(likely, edits(F.col("longer"), F.col("shorter"), most))
    # As a row of its own, the distance is worked out once, and not again for the filter.
    measured = both.select("a", "b", "by_words", "size", F.explode(F.array(distance)).alias("edits"))
    return measured.filter(F.col("edits") <= allowed(F.col("size"), most)).select("a", "b")


def turned_rest(both: DataFrame) -> DataFrame:
    """Pairs without the units that both lines start with, the rest in reverse order."""
    differs = F.zip_with("longer", "shorter", lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, True).cast("int")
    both = both.withColumn("from", F.when(first > 0, first).otherwise(F.size("longer") + 1))
    return both.select(
        "a", "b", "by_words", "size", *(F.reverse(F.slice(x, F.col("from"), F.size(x))).alias(x) for x in ("longer", "shorter"))
    )


def line_classes(docs: DataFrame, most: int = MAX_EDITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """One row per different line: line_id, its first document, copies, and the class of near-equal lines."""
    lines = document_lines(docs)
    counts = lines.groupBy("line_id").agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies"))
    classes = connected_components(line_links(lines, most, group_size)).select(F.col("node").alias("line_id"), "component")
    return counts.join(classes, "line_id", "left").select(
        "line_id", "first_doc_id", "copies", F.coalesce("component", "line_id").alias("class_id")
    )


def classed_lines(docs: DataFrame, most: int = MAX_EDITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """One row per line of every document: doc_id, line_no, line_id, copies, class_id and whether it stays.

    Of each class one line stays, the first by doc_id and line_no; those
    without a doc_id come last. Blank lines part paragraphs and all stay.
    """
    lines = document_lines(docs).select("doc_id", "line_no", "line_id", (~F.col("line").rlike(r"\S")).alias("blank"))
    # Repeated rows are told apart by a number, which is written to stay the same.
    lines = saved(lines.withColumn("place", F.monotonically_increasing_id()), "placed-lines")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line_no", "place")
    classes = line_classes(docs, most, group_size).select("line_id", "copies", "class_id")
    firsts = lines.groupBy("line_id").agg(F.min(place).alias("first"))
    classes = saved(classes.join(firsts, "line_id"), "line-classes")
    kept = classes.groupBy("class_id").agg(F.min("first")["place"].alias("kept"))
    stays = (F.col("blank") | (F.col("place") == F.col("kept"))).alias("stays")
    return lines.join(saved(classes.drop("first").join(kept, "class_id"), "kept-lines"), "line_id").select(
        "doc_id", "line_no", "line_id", "copies", "class_id", stays
    )


def document_line_classes(spark, folder: str) -> DataFrame:
    """Every line of the documents with its class of near-equal lines and whether it stays."""
    return classed_lines(spark.read.parquet(f"{folder}/documents.parquet"))
