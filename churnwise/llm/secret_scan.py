"""Find secrets in texts: by their form, and by how random they look.

Fixed patterns find assignments of credentials, access keys and long hexadecimal numbers. A
pair of character Markov models finds the rest: one is trained on random strings, one on the
corpus's own long words and on paths and numbered names, and a string that the first makes much likelier than the second is
reported. Training counts pairs of characters in labelled samples; scoring sums one weight per
pair. Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of secrets with a fixed form, in the order in which spans that begin together are listed.
PATTERNS = {"assign": _ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
SHORTEST_VALUE = 6

#: The name of spans that the models find, and the strings that they judge.
RANDOM = "random"
_CHARACTERS = "[A-Za-z0-9+/_=-]"
TOKEN = _CHARACTERS + "{20,}"
# Ordinary strings to learn from. With digits and signs they are shorter than what is judged, so that no secret of the
# corpus teaches the models that it is ordinary.
_WORD = f"(?<!{_CHARACTERS})(?:[A-Za-z_-]{{8,}}|{_CHARACTERS}{{8,19}})(?!{_CHARACTERS})"
#: A string is reported if it is at least e**20 times likelier as a random string than as a word.
LEAST_EVIDENCE = 20.0
#: Documents whose long words serve as samples of ordinary strings, and the number of random samples.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_STRINGS = 5_000

# What paths, addresses and identifiers are often made of.
_PARTS = (
    "account admin api archive article assets backup bin blog build cache category config content customer data default "
    "docs download en etc event export file form group guide help home html image import index info install invoice item "
    "javascript lib local log login main manual media message module name network news number object office online order "
    "package page photo plugin policy post press product profile project public python read record release report "
    "research review root search section server service settings share shop site source static status story style summary "
    "support system table tag template test theme title tools topic update upload user usr var version video view web wiki world"
).split()

_CODES = 128
# Observations that the general frequencies count for.
_PRIOR = 5.0


def random_samples(spark, n: int = SAMPLE_STRINGS) -> DataFrame:
    """Made-up secrets to learn from: hashes of numbers in Base64 and as hexadecimal digits."""
    seeds = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("digits"))
    texts = F.array(F.rtrim(F.base64(F.unhex("digits")), F.lit("=")), F.substring("digits", 1, 32))
    return seeds.select(F.explode(texts).alias("string"), F.lit(1).alias("is_random"))


def name_samples(spark, n: int = SAMPLE_STRINGS) -> DataFrame:
    """Made-up paths, addresses and identifiers with numbers, as ordinary strings to learn from."""
    draw = lambda k, below: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(below)).cast("int")
    a, b, c, d = (F.get(F.array(*map(F.lit, _PARTS)), draw(k, len(_PARTS))) for k in range(4))
    year, month, number = draw(4, 50) + 1990, F.lpad(draw(5, 12) + 1, 2, "0"), draw(6, 10**6)
    forms = F.array(
        F.format_string("/%s/%s/%s/%s", a, b, c, d),
        F.format_string("%s/%d/%s/%s-%s-%s", a, year, month, b, c, d),
        F.format_string("%s-%s-%d-%06d", a, b, year, number),
        F.format_string("%s_%s_%d/%s%d", a, b, number, c, month.cast("int")),
        F.format_string("%s%s%s%s%d", a, F.initcap(b), F.initcap(c), F.initcap(d), month.cast("int")),
    )
    return spark.range(n).select(F.get(forms, F.pmod("id", F.size(forms)).cast("int")).alias("string"), F.lit(0).alias("is_random"))


def ordinary_samples(documents: DataFrame, n: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Long words of ``n`` documents, chosen by a hash of their ids, without what the patterns find."""
    chosen = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    text = F.col("text")
    for pattern in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
    return rows.select(F.explode(words).alias("string"), F.lit(0).alias("is_random"))


def train_weights(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of ASCII characters, at 128 times the first plus the second.

    ``samples`` has columns string and is_random (1 or 0). Where a model has seen little after
    a character, it goes by how common the next one is in general.
    """
    steps = F.expr("transform(sequence(1, length(string) - 1), i -> substring(string, i, 2))")
    pairs = samples.where("length(string) > 1").select("is_random", F.explode(steps).alias("pair"))
    counts = {(row[0], row[1]): row[2] for row in pairs.groupBy("is_random", "pair").count().collect()}  # at most 128 * 128 each
    alphabet = sorted({c for _, pair in counts for c in pair if ord(c) < _CODES})
    weights = [0.0] * _CODES**2
    for kind, sign in ((0, -1), (1, 1)):
        table = [[counts.get((kind, first + second), 0) for second in alphabet] for first in alphabet]
        common = [sum(column) + 0.5 for column in zip(*table)]
        total = sum(common)
        for first, row in zip(alphabet, table):
            for second, seen, usual in zip(alphabet, row, common):
                share = (seen + _PRIOR * usual / total) / (sum(row) + _PRIOR)
                weights[ord(first) * _CODES + ord(second)] += sign * math.log(share)
    return weights


def evidence(string: Column, weights: list[float]) -> Column:
    """How much likelier, as a logarithm, an ASCII string is under the model of random strings."""
    table = F.lit(weights)
    codes = F.transform(F.split(string, ""), F.ascii)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))

    def step(so_far: Column, code: Column) -> Column:
        weight = F.when(so_far["last"] > 0, F.get(table, so_far["last"] * _CODES + code)).otherwise(0.0)
        return F.struct((so_far["sum"] + weight).alias("sum"), code.alias("last"))

    return F.aggregate(codes, start, step)["sum"]


def _spans(kind: str, order: int, pattern: str, keep) -> Column:
    """The matches of a pattern that pass ``keep``, as structs of begin, order, kind and end.

    The text between the matches gives their positions.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,match:string>>").alias("found"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        found = F.struct(begin.alias("begin"), pair["match"].alias("match"))
        return F.struct(
            (begin + F.length(pair["match"])).alias("at"), F.array_append(so_far["found"], found).alias("found")
        )

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    found = F.filter(F.aggregate(pairs, start, step)["found"], lambda x: keep(x["match"]))
    spans = F.transform(found, lambda x: F.struct(
        x["begin"].alias("begin"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
        (x["begin"] + F.length(x["match"])).alias("end"),
    ))
    none = F.array().cast("array<struct<begin:int,order:int,kind:string,end:int>>")
    return F.when(F.col("text").rlike(pattern), spans).otherwise(none)


def find_secrets(documents: DataFrame, weights: list[float]) -> DataFrame:
    """The secrets in every text: doc_id and spans (begin, order, kind, end), sorted by position.

    Reads ``doc_id`` and ``text``; other columns are ignored. Positions count characters, and
    the end is the first character after the secret. Missing and empty texts have none. A
    string that the models report is left out if a pattern has found it already.
    """
    long_enough = lambda match: F.length(F.regexp_extract(match, _ASSIGN, 2)) >= SHORTEST_VALUE
    tests = {"assign": long_enough}
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = [_spans(kind, i, p, tests.get(kind, lambda _: F.lit(True))) for i, (kind, p) in enumerate(PATTERNS.items())]
    random = _spans(RANDOM, len(PATTERNS), TOKEN, lambda match: evidence(match, weights) >= LEAST_EVIDENCE)
    found = texts.select("doc_id", F.concat(*named).alias("named"), random.alias("random"))
    new = F.filter("random", lambda x: ~F.exists("named", lambda y: (y["begin"] < x["end"]) & (x["begin"] < y["end"])))
    return found.select("doc_id", F.sort_array(F.concat("named", new)).alias("spans"))


def scan(documents: DataFrame) -> DataFrame:
    """``find_secrets`` with models trained on random strings, made-up names and the documents' own words."""
    spark = documents.sparkSession
    samples = stored(random_samples(spark).union(name_samples(spark)).union(ordinary_samples(documents)), "string-samples")
    return find_secrets(documents, train_weights(samples))
