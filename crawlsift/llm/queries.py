"""Run each operator with its production settings on a directory of Parquet tables (documents, labels, embeddings)."""

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import let
from crawlsift.llm import spans
from crawlsift.llm.documents import text_or_empty, with_struct_fields, split_words
from crawlsift.llm.language import identify_languages, train_language_model
from crawlsift.llm.mixing import MixPlan, plan_mix
from crawlsift.llm.packing import pack_documents
from crawlsift.llm.quality import evaluate_quality
from crawlsift.llm.search import quantize, top_inner_products
from crawlsift.llm.sharding import assign_shards, make_shard_names, write_shards
from crawlsift.llm.simhash import near_duplicate_groups
from crawlsift.llm.substring_dedup import remove_repeated_passages
from crawlsift.llm.suffix_dedup import remove_repeated_bytes
from crawlsift.llm.toxicity import score_toxicity, train_toxicity_model
from crawlsift.sources.tables import table_path


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with at most two epochs per source and weights cycling through 3, 1, 2."""
    return plan_mix(
        docs,
        lambda sources: dict(zip(sources, itertools.cycle([3, 1, 2]))),
        scale=1.5,
        max_epochs=2,
    )


def pack_with_defaults(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens and add a checksum for each piece.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = pack_documents(docs, tokenizer_file, capacity=2048, end_id=0)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, removed line count per rule, and cleaned text."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    cleaning_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
        "clean_text",
    ]
    return evaluate_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *metric_cols, *cleaning_cols
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document and the shards they go to."""
    usage = plan_standard_mix(read_documents(spark, sf_dir)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and return the top five matches for each id divisible by 50."""
    vectors = quantize(spark.read.parquet(table_path(sf_dir, "embeddings")), scale=256)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_documents(spark, sf_dir).select("doc_id", "text"), min_bytes=400
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        spans.total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove later copies of 50-word passages and return per-document counts and a digest of the remaining words."""
    removed_count = spans.total_span_length(F.col("removed_spans"))

    def summarize(kept_words: Column) -> Column:
        digest = F.sha2(F.array_join(kept_words, " "), 256)
        return F.struct(
            (F.size(kept_words) + removed_count).alias("n_words"),
            removed_count.alias("n_removed"),
            digest.alias("kept_sha256"),
        )

    deduplicated = remove_repeated_passages(
        read_documents(spark, sf_dir).select("doc_id", "text"), min_words=50
    )
    return with_struct_fields(
        deduplicated, let(split_words(text_or_empty()), summarize)
    ).drop("text", "removed_spans")


def document_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards (in scratch space by default) and read back each document's assignment."""
    assigned = assign_shards(read_documents(spark, sf_dir), make_shard_names(64))
    written = write_shards(
        assigned, output_dir or storage.scratch_folder(spark, "shards")
    )
    return written.select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language. One of five folds is excluded from training and flagged as `held_out`."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", in_fold(5, 0))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece under the default packing settings."""
    return pack_with_defaults(read_documents(spark, sf_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity. One of four folds is excluded from training and flagged as `held_out`."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(4, 2)
    model = train_toxicity_model(
        docs, spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
