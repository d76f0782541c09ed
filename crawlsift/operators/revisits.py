"""Resolve the text of revisit records, which a crawler writes in place of a payload it has already stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift import storage
from crawlsift.functions.base import ascii_lower, column_function, let
from crawlsift.functions.headers import header_value
from crawlsift.functions.urls import record_id
from crawlsift.operators.documents import with_text
from crawlsift.operators.sieves import prefilter_for_parsing
from crawlsift.operators.skew import salted_left_join
from crawlsift.schemas import RECORD_KEY

# Methods for matching a revisit to its original response, in priority order.
_MATCH_METHODS = ("record_id", "digest")
_ORIGINAL_KEY = ("original_file", "original_offset")


@column_function
def _digest(headers: Column) -> Column:
    return let(header_value(headers, "WARC-Payload-Digest"), ascii_lower)


def _explode_match_keys(record_identifier: Column) -> Column:
    """Explode each record into two rows: `rank` indexes `_MATCH_METHODS`, and `clue` is that method's join key."""
    return F.posexplode(F.array(record_identifier, _digest("headers"))).alias(
        "rank", "clue"
    )


def _link_to_originals(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    join_key = ["rank", "clue"]
    exploded = revisits.select(
        *RECORD_KEY,
        record_id("target_uri", "warc_date").alias("id"),
        _explode_match_keys(header_value("headers", "WARC-Refers-To")),
    )
    revisit_keys, key_count = storage.materialize_and_count(
        exploded.distinct(), "clues"
    )
    first_response_per_key = (
        responses.select(*_ORIGINAL_KEY, _explode_match_keys(F.col("record_id")))
        .filter(F.col("clue") != "")
        .groupBy(join_key)
        .agg(F.min(F.struct("rank", *_ORIGINAL_KEY)).alias("original"))
    )
    matched_by = F.coalesce(
        F.get(F.lit(list(_MATCH_METHODS)), "original.rank"), F.lit("none")
    )
    return (
        salted_left_join(
            revisit_keys, first_response_per_key, join_key, RECORD_KEY, key_count
        )
        .groupBy(*RECORD_KEY, "id")
        .agg(F.min("original").alias("original"))
        .select(
            *RECORD_KEY,
            "id",
            matched_by.alias("matched_by"),
            *(f"original.{name}" for name in _ORIGINAL_KEY),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each revisit with the record key, status and text of its original response.

    The original is matched on WARC-Refers-To, falling back to the payload digest, with ties broken by lowest record
    key. `matched_by` holds the match method, or 'none'. Matching uses headers only, and only originals are parsed,
    once each regardless of how many revisits refer to them.
    """
    revisits = records.filter(F.col("warc_type") == "revisit")
    responses = records.filter(
        (F.col("warc_type") == "response") & F.col("payload").isNotNull()
    ).withColumnsRenamed(dict(zip(RECORD_KEY, _ORIGINAL_KEY)))
    links, link_count = storage.materialize_and_count(
        _link_to_originals(revisits, responses), "revisits"
    )
    originals = prefilter_for_parsing(
        responses.select(*_ORIGINAL_KEY, "payload"), links, _ORIGINAL_KEY, link_count
    )
    texts = (
        with_text(originals, "payload")
        .select(*_ORIGINAL_KEY, "status", "text")
        .dropDuplicates(_ORIGINAL_KEY)
    )
    return salted_left_join(links, texts, _ORIGINAL_KEY, RECORD_KEY, link_count).select(
        *links.columns, "status", "text"
    )
