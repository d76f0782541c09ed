"""Tokenizes documents and packs them into training sequences, never splitting a document that fits in one sequence.

Document pieces are hash-partitioned into bin-packing instances of bounded size. Each instance is a representative
sample of piece lengths and is packed independently. Compared with global packing, this costs about one extra sequence
in several thousand.
"""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.base import total
from crawlsift.llm import bins
from crawlsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    mix64,
)
from crawlsift.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_size,
    map_batches,
    release_memory,
)
from crawlsift.llm.documents import row_key, text_or_empty
from crawlsift.llm.tokens import ID_TYPE, Encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKENIZED_BYTES = 1 << 21
# Per-row overhead added to the text size when sizing packing instances.
_ROW_BYTES = 256


def _pieces(docs: DataFrame, encoder: Encoder, capacity: int, end_id: int) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Each piece gets a pseudorandom key, `lot`, which also differs between duplicate rows within a task.
    """

    def tokenize(batches: Batches) -> Iterator[list]:
        occurrences = Counter()

        def count_occurrence(row_hash: int) -> int:
            occurrences[row_hash] += 1
            return occurrences[row_hash]

        for batch in rebatch_by_size(batches, "text", _TOKENIZED_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            rows = lengths_to_parent_indices(n_pieces)
            piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = doc_lengths[rows] - (n_pieces[rows] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            token_bytes = to_binary_array(
                token_ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
            )

            hashes = batch["row_hash"].to_numpy()
            salted_hashes = mix64(
                (hashes + list(map(count_occurrence, hashes.tolist()))).view(np.uint64)
            )
            shuffle_keys = mix64(salted_hashes[rows] + piece_idx.view(np.uint64))
            yield [
                batch["doc_id"].take(rows),
                piece_idx,
                ends - lengths,
                lengths,
                token_bytes,
                shuffle_keys,
            ]

    texts = docs.select(
        F.col("doc_id").cast("long"),
        *row_key(),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_batches(texts, tokenize, f"{_PIECE_SCHEMA}, lot long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    instance_bytes: int = 1 << 25,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and bin-pack them into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the rest are full. The
    result has one row per piece: `doc_id`, the zero-based `piece` index, `start` and `length` within the document's
    tokens, the token `ids` as little-endian unsigned 32-bit integers, `sequence_id`, and the `offset` within that
    sequence. Other columns are dropped.

    Executors do not need access to `tokenizer_file`. Each task packs about `instance_bytes` of text at a time.

    A null or empty text produces only `end_id`. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are ordered by a hash, so the order and partitioning of distinct rows do not matter.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def pack_instance(key: tuple, pieces: pa.Table) -> pa.Table:
        release_memory()
        order = np.argsort(pieces["lot"].to_numpy())
        bin_ids = np.empty_like(order)
        offsets = np.empty_like(order)
        bin_ids[order], offsets[order] = bins.pack(
            pieces["length"].to_numpy()[order].tolist(), capacity
        )
        packed = pieces.drop_columns(["lot", "instance"])
        return packed.append_column(
            "sequence_id", [key[0].as_py() << 32 | bin_ids]
        ).append_column("offset", [offsets])

    corpus_bytes = docs.agg(
        total(F.octet_length(text_or_empty()) + _ROW_BYTES)
    ).first()[0]
    n_instances = max(math.ceil(corpus_bytes / instance_bytes), 1)
    return (
        _pieces(
            docs,
            Encoder(Path(tokenizer_file).read_text(encoding="utf-8")),
            capacity,
            end_id,
        )
        .withColumn("instance", F.pmod("lot", F.lit(n_instances)))
        .groupBy("instance")
        .applyInArrow(pack_instance, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Each row has the token `ids`, plus the `doc_ids` and `offsets` needed to build attention masks.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
