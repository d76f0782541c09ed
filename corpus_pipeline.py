"""Five-stage pipeline that turns a table of documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
return `DOCUMENT_COLUMNS`; extra columns are ignored. Every stage accepts an empty DataFrame.

The first and last stages send full texts to Python workers lazily, when the caller writes the result. They therefore
leave a small Arrow batch size set on the session, unless one is already configured; `run` restores the original config.

    spark-submit corpus_pipeline.py <directory containing documents.parquet> <new output directory>
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift import settings, storage
from crawlsift.llm.language import has_letter, identify_languages, train_language_model
from crawlsift.llm.packing import assemble_sequences
from crawlsift.llm.queries import read_documents, plan_standard_mix, pack_with_defaults
from crawlsift.llm.simhash import drop_near_duplicates
from crawlsift.llm.substring_dedup import remove_repeated_passages

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def _text_length() -> Column:
    return F.length("text").cast("long")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    Texts that are null or contain no letters are dropped; if no row is labelled, this is the only filter. A null `lang`
    is filled with the prediction. Duplicate rows are either all kept or all dropped.
    """
    settings.apply_defaults(spark, settings.SMALL_ARROW_BATCH_SETTINGS)
    model = train_language_model(docs)
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else has_letter(F.col("text"))
    )
    accepted_df = identify_languages(docs.select(*DOCUMENT_COLUMNS), model).filter(
        is_accepted
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest id per group (nulls last)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a document with a smaller id, dropping documents left empty.

    All other texts are unchanged, including null or empty texts and those with a null id.
    """
    deduplicated_df = remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), min_words=50
    )
    is_unchanged = F.size("removed_spans") == 0
    filtered_df = deduplicated_df.filter(is_unchanged | (F.col("text") != ""))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(_text_length())
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights and shuffle. A document sampled twice yields two rows with the same id.

    A null source is treated as its own source. Texts with no words are excluded.
    """
    mixed_df = plan_standard_mix(docs.select(*DOCUMENT_COLUMNS)).documents()
    return mixed_df.withColumn("n_chars", _text_length()).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return a row per chunk with token ids and sequence position."""
    settings.apply_defaults(spark, settings.SMALL_ARROW_BATCH_SETTINGS)
    return pack_with_defaults(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in shared scratch space."""
    docs = read_documents(spark, sf_dir)
    with (
        settings.defaults(spark, settings.SMALL_ARROW_BATCH_SETTINGS),
        storage.temporary_folder(spark, "corpus-pipeline") as temp_dir,
    ):
        for name, stage in STAGES:
            is_last = name == STAGES[-1][0]
            docs = storage.materialize(
                stage(spark, docs, sf_dir), name, within=None if is_last else temp_dir
            )
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, and write a Parquet table with a row of token ids for each training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, options.tables)).write.parquet(options.output)


if __name__ == "__main__":
    main()
