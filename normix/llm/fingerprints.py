"""Fingerprints of whole texts whose likeness estimates how much of their wording is shared.

A text is a set of words, each weighing its letters times its occurrences.
Words end at white space of any kind, so a text wrapped anew stays the same.
Consistent weighted sampling draws one word and a level of its weight for each
place of the fingerprint, from gamma variates that depend on the word and the
place alone. Two texts draw the same with a probability equal to their
generalised Jaccard similarity: the sum of the words' smaller weights over the
sum of the larger ones.

Null texts count as empty; texts without words have a fingerprint of zeros and
are alike. Rows with equal ``doc_id`` are fingerprinted one by one and follow
each other. Rows without one come before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normix.session import output_dir, read_table, write_table

PLACES = 32
ROWS_PER_BLOCK = 2_000
MAX_BLOCKS = 10_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def blocks_in_order(docs: DataFrame) -> list[int]:
    """The first ``doc_id`` of each block of about ``ROWS_PER_BLOCK`` rows, ascending; at most ``MAX_BLOCKS``."""
    n = min(MAX_BLOCKS, docs.count() // ROWS_PER_BLOCK + 1)
    at = F.array(*(F.lit(i / n) for i in range(n)))
    row = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", at, F.lit(10 * n)).alias("firsts")).first()
    return sorted({row.least, *row.firsts}) if row.firsts else []


def _with_block(rows: DataFrame, firsts: list[int]) -> DataFrame:
    """Add how many blocks begin at or before ``doc_id``, by binary search; 0 without an id.

    Each step is a column of its own and none has a lambda: so Spark works out
    the former step once, and sees that two uses of the rows can share a shuffle.
    """
    starts = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<bigint>")
    rows = rows.withColumn("block", F.lit(0))
    for bit in reversed(range(len(firsts).bit_length())):
        ahead = F.col("block") + (1 << bit)
        rows = rows.withColumn("block", F.when(F.try_element_at(starts, ahead) <= F.col("doc_id"), ahead).otherwise(F.col("block")))
    return rows.withColumn("begins", F.try_element_at(starts, F.greatest("block", F.lit(1))) == F.col("doc_id"))


def with_next(docs: DataFrame) -> DataFrame:
    """``block``, ``nth``, ``doc_id`` and ``text`` of each row, with ``next_id`` and ``next_text`` of the one that follows.

    The last document is followed by the first that has an id. ``block`` and
    ``nth`` number the rows. The first row of a block is also dealt to the block
    before, to follow its last.
    """
    firsts = blocks_in_order(docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if not firsts:
        rows = rows.select(F.lit(0).alias("block"), F.lit(0).alias("late"), "doc_id", "text")
    else:
        place = lambda block, late: F.struct(block.cast("int").alias("block"), F.lit(late).alias("late"))
        own, before = place(F.col("block"), 0), place(F.col("block") - 1, 1)
        places = F.when(~F.col("begins") | F.col("doc_id").isNull(), F.array(own)).when(F.col("block") > 1, F.array(own, before))
        rows = _with_block(rows, firsts).withColumn("at", F.explode(places.otherwise(F.array(own, before, place(F.lit(len(firsts)), 1)))))
        rows = rows.select("at.block", "at.late", "doc_id", "text")
    order = Window.partitionBy("block").orderBy("late", "doc_id", "text")
    following = rows.select(
        "block", "late", "doc_id", "text", F.row_number().over(order).alias("nth"),
        F.lead("doc_id").over(order).alias("next_id"), F.lead("text", 1, "").over(order).alias("next_text"),
    )
    return following.where("late = 0").drop("late")


def _sample(place: int) -> Column:
    """What the word ``term`` whose weight has the logarithm ``size`` bids for a place: the lowest bid wins it.

    A hash of word and place gives four uniform variates, whose products in
    pairs make two gamma variates; other bits of ``term`` give the shift. The
    lower 16 bits of the result name the word and the level of its weight.
    """
    bits = F.xxhash64("term", F.lit(place))
    unit = lambda at: (F.shiftrightunsigned(bits, at).bitwiseAND(F.lit(0xFFFF)) + 0.5) / F.lit(65536.0)
    r, cost = -F.log(unit(0) * unit(16)), -F.log(unit(32) * unit(48))
    shift = F.shiftrightunsigned("term", place % 32).bitwiseAND(F.lit(0x7FFFFFFF)) / F.lit(float(1 << 31))
    level = F.floor(F.col("size") / r + shift)
    bid = F.log(cost) - r * (level - shift + 1)
    scaled = ((bid + 1000) * float(1 << 32)).cast("long")
    return F.shiftleft(scaled, 16).bitwiseOR(F.col("term").bitwiseXOR(level).bitwiseAND(F.lit(0xFFFF)))


def _likeness(a: str, b: str) -> Column:
    """The share of places at which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / PLACES


def _text(drawn: str) -> Column:
    """A fingerprint as four hex digits for each place."""
    return F.lower(F.array_join(F.transform(drawn, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def draw(words: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest bids ``p0``, ``p1``... for each place among the words (``term``, ``weight``) of each of the ``keys``."""
    sized = words.select(*keys, "term", F.log(F.col("weight").cast("double")).alias("size"))
    return sized.groupBy(*keys).agg(*(F.min(_sample(j)).alias(f"p{j}") for j in range(PLACES)))


def draw_both(rows: DataFrame, keys: list[str], texts: tuple[str, str]) -> DataFrame:
    """The fingerprints of both ``texts`` of each row, under their names, as arrays of ``PLACES`` 16-bit numbers.

    Words that weigh the same in both texts bid once for both. A text without
    words has a null fingerprint, or no row if neither has any.
    """
    versions = F.explode(F.array(*(F.struct(F.lit(v).alias("version"), F.col(c).alias("text")) for v, c in enumerate(texts))))
    words = rows.select(*keys, versions.alias("v")).select(*keys, "v.version", F.explode(F.split(F.lower("v.text"), WHITE_SPACE)).alias("word"))
    words = words.where("word != ''").select(*keys, "version", F.xxhash64("word").alias("term"), F.length("word").alias("letters"))
    weights = [F.sum(F.when(F.col("version") == v, F.col("letters")).otherwise(0)).alias(f"w{v}") for v in (0, 1)]
    use = lambda weight, in_: F.struct(F.col(weight).alias("weight"), F.lit(in_).alias("in"))
    uses = F.when(F.col("w0") == F.col("w1"), F.array(use("w0", "both"))).otherwise(F.array(use("w0", "0"), use("w1", "1")))
    terms = words.groupBy(*keys, "term").agg(*weights).select(*keys, "term", F.explode(uses).alias("use"))
    bids = draw(terms.select(*keys, "term", "use.in", "use.weight").where("weight > 0"), [*keys, "in"])
    lowest = lambda v, j: F.min(F.when(F.col("in").isin("both", str(v)), F.col(f"p{j}")))
    won = bids.groupBy(*keys).agg(*(F.array(*(lowest(v, j).bitwiseAND(F.lit(0xFFFF)) for j in range(PLACES))).alias(c) for v, c in enumerate(texts)))
    return won.select(*keys, *(F.when(F.col(c)[0].isNotNull(), F.col(c)).alias(c) for c in texts))


def compare_with_edited(docs: DataFrame, folder: str) -> DataFrame:
    """Fingerprint each text and a version whose last quarter is replaced by the beginning of the next document.

    ``near_edited`` and ``near_next`` are the likeness of the text's
    fingerprint to that of its edited version and of the next document.
    """
    rows = with_next(docs)
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("block", "nth", "doc_id", "next_id", "text", edited.alias("edited"))
    drawn = draw_both(rows, ["block", "nth"], ("text", "edited")).toDF("block", "nth", "own", "changed")
    facts = rows.select("block", "nth", "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    none = F.array_repeat(F.lit(0).cast("long"), PLACES)
    found = facts.join(drawn, ["block", "nth"], "left")
    found = write_table(found.withColumns({c: F.coalesce(c, none) for c in ("own", "changed")}), f"{folder}/drawn")
    following = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("next"))
    return found.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", _text("own").alias("fingerprint"), _text("changed").alias("edited_fingerprint"),
        _likeness("own", "changed").alias("near_edited"), F.coalesce(_likeness("own", "next"), F.lit(0.0)).alias("near_next"),
    )


def run_fingerprints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fingerprint the whole ``documents`` table and compare each text with an edited version and the next document."""
    return compare_with_edited(read_table(spark, tables_dir, "documents"), output_dir(spark, "fingerprints", out_dir))
