"""Rules that reject documents whose text doesn't look like ordinary prose of its language.

Each document's histograms of character classes and of its language's most common words are
compared with those of all sound documents of that language by the Jensen-Shannon distance.
Everything is built-in column functions over one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.lookup import rows_not_in
from churnwise.llm.storage import stored

#: Documents with fewer words are rejected; their histograms would say little.
FEWEST_WORDS = 50
#: Documents in which more than this percentage of the words is in repeated phrases are rejected.
MOST_REPEATED = 50
#: Largest distances (0: the same, 1: nothing in common) from the language's histograms.
MOST_CLASS_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.25
#: Sound documents that a language needs for histograms of its own.
FEWEST_REFERENCES = 100
#: With fewer words, chance moves the shares of common words too much to judge them.
FEWEST_WORDS_FOR_HISTOGRAM = 100

#: Common words by language; documents in other languages are judged by their characters alone.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "für", "ein"],
    "en": ["the", "of", "and", "to", "in", "that", "it", "is", "was", "for", "with", "as"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "las", "por", "con", "para"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "dans", "pour"],
}
N_COMMON = 12

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_CLASSES = ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:!?'\"()-"]


def _measured(documents: DataFrame) -> DataFrame:
    """Per document its language, the measures of the basic rules, and its two histograms."""
    known = F.when(F.col("lang").isin(list(COMMON_WORDS)), F.col("lang")).otherwise("")
    rows = documents.select("doc_id", known.alias("language"), F.coalesce("text", F.lit("")).alias("_text"))
    trimmed = F.btrim("_text", F.lit(_BLANKS))
    rows = rows.select(
        "*",
        F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("words"),
        F.regexp_replace("_text", r"[a-zà-ÿ\s]+", "").alias("marks"),  # few characters are left to be counted by class
    )
    number_of = lambda characters: F.length("marks") - F.length(F.translate("marks", characters, ""))

    # Phrases of three words by their hashes; sorting brings equal ones together.
    rows = rows.withColumn("phrases", F.expr("""
        if(size(words) < 3, array(), transform(
            slice(arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words))), 1, size(words) - 2),
            x -> xxhash64(x)))
    """))
    rows = rows.withColumn("phrases", F.expr(
        "if(size(array_distinct(phrases)) < size(phrases), sort_array(transform(phrases, (p, i) -> struct(p, i))), array())"
    ))
    repeated = F.expr(
        "transform(filter(phrases, (x, i) -> x.p = get(phrases, i - 1).p or x.p = get(phrases, i + 1).p), x -> x.i)"
    )
    covered = F.flatten(F.transform(repeated, lambda i: F.array(i, i + 1, i + 2)))

    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    common = F.lit(None)
    for language, listed in COMMON_WORDS.items():
        counts = [F.size("words") - F.size(F.array_remove("words", word)) for word in listed]
        common = F.when(F.col("language") == language, F.array(*counts, F.size("words"))).otherwise(common)

    return rows.select(
        "doc_id", "language",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        number_of(_SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        F.array(
            F.length("_text") - F.length(F.array_join("words", "")), number_of(_SYMBOLS), *map(number_of, _CLASSES), F.length("_text")
        ).alias("classes"),
        common.alias("common"),
    )


def _shares(histogram: Column) -> Column:
    """A histogram's counts, whose last entry is the total, as shares of it; the last one is the rest."""
    total = F.greatest(F.element_at(histogram, -1), F.lit(1))
    parts = F.transform(F.slice(histogram, 1, F.size(histogram) - 1), lambda x: x / total)
    return F.concat(parts, F.array(1 - F.aggregate(parts, F.lit(0.0), lambda x, y: x + y)))


def jensen_shannon(first: Column, second: Column) -> Column:
    """The Jensen-Shannon distance of two arrays of shares, from 0 to 1."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    divergence = F.aggregate(F.zip_with(first, second, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda x, y: x + y)
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def quality_report(documents: DataFrame) -> DataFrame:
    """The measures of every document, and whether it is kept.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns doc_id, n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in phrases of three that the text repeats), base_failed (too short or
    too repetitive), class_distance, word_distance and kept.

    A document is compared with those of its language that don't fail. Where they are fewer than
    ``FEWEST_REFERENCES``, the characters of all languages together serve instead, so that a text can't
    vouch for itself, and common words aren't compared.

    Missing, empty and blank texts have no words and fail. Documents in a language that is
    missing or not listed share one reference and have no word distance.
    """
    measured = stored(_measured(documents), "quality-measures")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    n_classes = len(_CLASSES) + 2

    # A reference per listed language and one for the others: a handful of rows.
    sums = lambda name, n: F.array(*[F.sum(F.col(name)[i]) for i in range(n + 1)])
    references = measured.where(~failed).groupBy("language").agg(
        F.count("*").alias("n"), sums("classes", n_classes).alias("classes"), sums("common", N_COMMON).alias("common")
    )
    enough = F.col("n") >= FEWEST_REFERENCES
    everything = F.array(*[F.sum(F.col("classes")[i]).over(Window.partitionBy()) for i in range(n_classes + 1)])
    references = references.select(
        "language", F.when(enough, F.col("classes")).otherwise(everything).alias("usual_classes"),
        F.when(enough, F.col("common")).alias("usual_common"),
    )
    compared = measured.join(F.broadcast(references), "language", "left")
    distance = lambda name: jensen_shannon(_shares(F.col(name)), _shares(F.col(f"usual_{name}")))
    compared = compared.withColumns({"class_distance": distance("classes"), "word_distance": distance("common")})
    judged = F.when(F.col("n_words") >= FEWEST_WORDS_FOR_HISTOGRAM, F.col("word_distance"))
    usual = (F.col("class_distance") <= MOST_CLASS_DISTANCE) & (F.coalesce(judged, F.lit(0.0)) <= MOST_WORD_DISTANCE)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "class_distance", "word_distance", (~F.col("base_failed") & usual).alias("kept"),
    )


def sound_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    report = quality_report(documents.select(key.alias("doc_id"), "text", "lang"))
    rejected = stored(report.where("not kept").select("doc_id").distinct(), "rejected")
    return rows_not_in(documents, key, rejected)
