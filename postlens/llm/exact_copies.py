"""Exact copies of documents, found with a two-pass Bloom filter.

Texts are equal when they are identical after replacing each run of ASCII white
space by one space; a null text counts as empty.  The first pass adds every text's
digest to a filter that also remembers which bits were set twice.  The second
pass tests each row against those: a row whose bits were not all set twice cannot
have a copy and passes straight through; only the others are shuffled and compared
exactly, so false positives cost a little work and never change the result.

The filter is a table of 64-bit words that grows with the number of rows (16 bits
each).  It is joined by word, so it is broadcast only where its measured size allows.

Rows without an id are kept behind all others of their group.  An empty table gives
an empty result; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session

BITS_PER_ROW = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with runs of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _word(digest: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit("word")), F.lit(words))


def _bits(digest: Column) -> Column:
    """Three of the 64 bits of a filter word."""
    spread = F.xxhash64(digest, F.lit("bits"))
    one = F.lit(1).cast("long")
    return F.expr("0L").bitwiseOR(F.call_function("shiftleft", one, spread.bitwiseAND(63).cast("int"))).bitwiseOR(
        F.call_function("shiftleft", one, F.shiftright(spread, 6).bitwiseAND(63).cast("int"))).bitwiseOR(
        F.call_function("shiftleft", one, F.shiftright(spread, 12).bitwiseAND(63).cast("int")))


def repeated_bits(digests: DataFrame, words: int) -> DataFrame:
    """First pass: the filter words (word, repeated) with the bits that two or more rows set.

    Rows are counted per word and bit pattern first, so a text that fills a third of
    the table reaches its word as one row per task.
    """
    patterns = (digests.select(_word(F.col("digest"), words).alias("word"), _bits(F.col("digest")).alias("bits"))
                .groupBy("word", "bits").agg(F.count(F.lit(1)).alias("rows")))
    folded = F.aggregate(
        "patterns", F.struct(F.expr("0L").alias("once"), F.expr("0L").alias("twice")),
        lambda seen, new: F.struct(
            seen["once"].bitwiseOR(new["bits"]).alias("once"),
            seen["twice"].bitwiseOR(F.when(new["rows"] > 1, new["bits"])
                                    .otherwise(seen["once"].bitwiseAND(new["bits"]))).alias("twice")),
        lambda seen: seen["twice"])
    return (patterns.groupBy("word").agg(F.collect_list(F.struct("bits", "rows")).alias("patterns"))
            .select("word", folded.alias("repeated")).where(F.col("repeated") != 0))


def with_repeat_flag(rows: DataFrame, repeats: DataFrame, words: int) -> DataFrame:
    """Second pass: ``rows`` (with ``digest``) plus ``suspect``, false where no copy can exist."""
    bits = _bits(F.col("digest"))
    return (rows.withColumn("word", _word(F.col("digest"), words)).join(repeats, "word", "left")
            .withColumn("suspect", F.coalesce(F.col("repeated").bitwiseAND(bits) == bits, F.lit(False)))
            .drop("word", "repeated"))


def _filter_words(rows: int) -> int:
    return max(1, rows * BITS_PER_ROW // 64)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, keep_id (smallest id of its group), group_size, kept and text_sha256.

    Of rows that repeat both id and text, exactly one is kept.
    """
    digests = session.stored(
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                    F.monotonically_increasing_id().alias("row")), "digests")
    words = _filter_words(digests.count())
    repeats = session.stored(repeated_bits(digests, words), "repeats")
    flagged = session.stored(with_repeat_flag(digests, repeats, words), "flagged")
    alone = flagged.where(~F.col("suspect")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "digest")
    suspects = flagged.where("suspect").drop("suspect")
    groups = session.stored(
        suspects.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
                                       .alias("first"), F.count(F.lit(1)).alias("group_size")), "copy_groups")
    grouped = suspects.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        "digest")
    return alone.union(grouped).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept",
                                       F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their copies: of equal texts, the row with the smallest id stays."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         text_digest(docs[text_col]).alias("digest"))
    digests = session.stored(packed.select("digest"), "digests")
    words = _filter_words(digests.count())
    repeats = session.stored(repeated_bits(digests, words), "repeats")
    flagged = with_repeat_flag(packed, repeats, words)
    row_id = F.col("row")[id_col]
    order = F.struct(row_id.isNull(), row_id, F.xxhash64("row"))
    first = flagged.where("suspect").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return flagged.where(~F.col("suspect")).select("row").union(first.select("row")).select("row.*")
