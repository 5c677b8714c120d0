"""The text operators applied to whole tables, each a function of (spark, input folder).

Where an operator returns texts, ids or spans, its job returns digests of them, so that
results can be compared between runs without moving the texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    chat_format,
    decontamination,
    fill_middle,
    lexical_search,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_lines,
    repeated_passages,
    secret_scan,
    token_files,
)


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document without passages that the corpus repeats."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, input_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words of them, and of which items."""
    overlap = decontamination.benchmark_overlap(_table(spark, input_dir, "documents"), _table(spark, input_dir, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and which one of it stays."""
    return near_duplicates.near_duplicate_groups(_table(spark, input_dir, "documents"), similarity=85)


def mix_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_report(_table(spark, input_dir, "documents"))


def judge_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    return quality.quality_report(_table(spark, input_dir, "documents"))


def find_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.scan(_table(spark, input_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != secret_scan.RANDOM)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def encode_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document as token ids, written to seekable files and read back from them."""
    return encoded(_table(spark, input_dir, "documents"))


def encoded(documents: DataFrame) -> DataFrame:
    """Writes the documents' token ids and describes each document as the files have it."""
    return token_files.read_token_files(token_files.write_token_files(documents, _tokenizer("word_bpe_49k.json"), end_id=1))


def find_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.find_licenses(_table(spark, input_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document without runs of lines that came earlier."""
    return repeated_lines.remove_repeated_lines(_table(spark, input_dir, "documents"))


def search_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    index = lexical_search.index_documents(_table(spark, input_dir, "documents"))
    return lexical_search.search(index, _table(spark, input_dir, "benchmark"), best=10)


def reorder_for_infilling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its middle moved to the end or as it was, and as it reads when put back in order."""

    @F.arrow_udf("string")
    def restored(text: pa.Array, form: pa.Array) -> pa.Array:
        return pa.array(map(fill_middle.restore, text.to_pylist(), form.to_pylist()), pa.string())

    return fill_middle.fill_in_middle(_table(spark, input_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored("text", "form"), 256).alias("restored_sha256"),
    )


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where every piece of a document stands in the packed sequences, read from these."""
    sequences = packing.packed_sequences(_table(spark, input_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    ids = F.expr("substring(ids, cast(4 * x.offset + 1 as int), cast(4 * x.length as int))")
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("x")).select(
        "x.doc_id", "x.piece", "x.start", "x.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "x.offset"
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations and describes them as they read back from the formatted texts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*[column.to_pylist() for column in batch.columns]):
                turns = chat_format.read_turns(text)
                learnt = "".join(chat_format.unescape(text[part["begin"] : part["end"]]) for part in loss)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((conv_id, len(turns), digest(said), len(learnt), digest(learnt), len(text)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names
            )

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return chat_format.format_conversations(conversations).select("conv_id", "text", "loss").mapInArrow(
        describe, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
