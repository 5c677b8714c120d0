"""Remove runs of lines that an earlier document, or an earlier part of the same one, has already.

Three consecutive lines make a window. Windows are compared over the whole corpus by a digest;
all but the first occurrence of a window are marked, and marked windows that overlap merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

# White space within a line, as SQL writes it.
_BLANKS = r" \t\u000b\u000c\r"


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document without lines in windows that occurred before.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_lines (those with
    a word), n_removed and text. Documents come in the order of their ids. Blank lines don't
    count and stay; white space around a line doesn't matter.

    Missing texts become empty, texts of fewer than three lines stay whole, and rows that share
    id and text are one document, so that neither loses lines to the other.
    """
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    numbered = texts.withColumn("lines", F.expr(rf"""
        filter(transform(split(text, '\n'), (line, i) -> struct(i, btrim(line, '{_BLANKS}') as line)), x -> x.line != '')
    """))
    windows = numbered.where("size(lines) >= 3").select("row_key", "doc_id", F.posexplode(F.expr("""
        transform(slice(lines, 1, size(lines) - 2), (x, i) ->
            unhex(md5(concat_ws('\n', x.line, lines[i + 1].line, lines[i + 2].line))))
    """)).alias("position", "digest"))
    place = F.struct("doc_id", "row_key", "position")
    first = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(stored(first.drop("n"), "repeated-line-windows"), "digest").where(place > F.col("first"))
    removed = later.groupBy("row_key").agg(F.collect_set("position").alias("starts"))

    covered = F.array_distinct(F.flatten(F.transform("starts", lambda i: F.array(i, i + 1, i + 2))))
    # Split before the join, a text is split once, not again for every line that stays.
    parts = numbered.select("row_key", "doc_id", F.expr(r"split(text, '\n')").alias("parts"), F.expr("lines.i").alias("places"))
    rows = parts.join(removed, "row_key", "left").withColumn("covered", F.coalesce(covered, F.array().cast("array<int>")))
    rows = rows.withColumn("gone", F.transform("covered", lambda i: F.get("places", i)))
    stays = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("gone"))
    return rows.select(
        "doc_id", F.size("places").cast("long").alias("n_lines"), F.size("covered").cast("long").alias("n_removed"),
        F.array_join(F.when(F.size("covered") > 0, F.transform(stays, lambda i: F.get("parts", i))).otherwise(F.col("parts")), "\n").alias("text"),
    )
