"""BPE encoding with a lookup table of distinct words, and decoding with a vocabulary table.

A tokenizer that drops whitespace gives the same ids for a text as for its words one at a time.
Spark splits the text into words, encodes each distinct word once, and joins the token ids back to
every occurrence.

Rare words use a shuffle join against the word table. The most frequent words, which would be hot
keys, and the vocabulary are bounded in size, so they are broadcast. Tasks look up whole Arrow
columns of words or ids in those tables, which preserves order and avoids a Spark row per token.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tracelake.llm.corpus import text_or_empty, select_text_columns
from tracelake.llm.steps import materialize_step, rebatch_by_bytes
from tracelake.scratch import release

MAX_BROADCAST_WORDS = 700_000

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# A word has at most one token id per byte, so this limits a broadcast row to about 200 bytes.
_MAX_BROADCAST_WORD_LENGTH = 24

_MAX_BATCH_BYTES = 4 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs_df: DataFrame,
    path: str,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each text into ``(doc_id, ids, packed)``.

    ``ids`` matches the output of the tokenizer at ``path`` without special tokens, truncation or
    padding, and ``packed`` holds the same ids as little-endian 32-bit integers. ``and_decode``
    applies :func:`decode` in the same step, which saves a Python process per task.

    Each input row produces one output row, even with a null or duplicate id. Null or blank text
    produces no token ids. Texts and words are never truncated, other columns are ignored, and
    empty input produces no rows.
    """
    docs_df = (
        select_text_columns(docs_df)
        .withColumn("text", F.make_valid_utf8(text_or_empty()))
        .select(
            F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"), "text"
        )
    )
    words_df = docs_df.select(
        F.explode(F.split("text", _WHITESPACE_PATTERN)).alias("word")
    )
    word_table_df = materialize_step(_build_word_table(words_df, _load(path)))
    frequent_words = (
        _select_frequent_words(word_table_df, max_broadcast_words)
        .toArrow()
        .combine_chunks()
    )
    frequent_words_bc = docs_df.sparkSession.sparkContext.broadcast(frequent_words)

    position_schema = (
        StructType([docs_df.schema["key"]]).add("place", "long").add("word", "string")
    )
    rare_positions_df = materialize_step(
        docs_df.mapInArrow(
            lambda batches: _find_rare_word_positions(batches, frequent_words_bc.value),
            position_schema,
        )
        .join(word_table_df, "word")
        .select("key", "place", "ids")
    )
    release(word_table_df)
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
    rare_ids_df = materialize_step(
        rare_positions_df.repartition("key")
        .groupBy("key")
        .agg(ordered_ids.alias("rare"))
    )
    release(rare_positions_df)

    # Compress the texts first: they dominate this shuffle, and Spark's fast codec saves little.
    texts_df = docs_df.select(
        "key", F.col("text").cast("binary"), F.octet_length("text").alias("size")
    )
    joined_df = (
        texts_df.mapInArrow(_compress_texts, texts_df.schema)
        .join(rare_ids_df, "key", "left")
        .select(
            "key.doc_id", "text", "size", F.coalesce("rare", F.array()).alias("rare")
        )
    )
    schema = (
        "doc_id long, ids array<int>, packed binary" + ", decoded string" * and_decode
    )
    postprocess = _make_decoder(docs_df.sparkSession, path) if and_decode else iter
    return joined_df.mapInArrow(
        lambda batches: postprocess(
            _assemble_token_ids(batches, frequent_words_bc.value)
        ),
        schema,
    )


def decode(encoded_df: DataFrame, path: str) -> DataFrame:
    """Add a ``decoded`` column with the tokens of the ``packed`` ids, joined by spaces.

    This matches how a tokenizer without a decoder decodes. Special tokens are kept, unknown ids are
    skipped, and null decodes to an empty string. Other columns are preserved, and an existing
    ``decoded`` column is replaced.
    """
    encoded_df = encoded_df.drop("decoded")
    schema = StructType(list(encoded_df.schema)).add("decoded", "string")
    return encoded_df.mapInArrow(_make_decoder(encoded_df.sparkSession, path), schema)


def _make_decoder(spark: SparkSession, path: str) -> Callable:
    tokenizer = _load(path)
    if tokenizer.decoder:
        raise ValueError(f"{path} has a decoder, so its text is not just its pieces")
    vocabulary = tokenizer.get_vocab()
    vocab_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    vocab_bc = spark.sparkContext.broadcast(vocab_table)
    return lambda batches: _decode_token_ids(batches, vocab_bc.value)


def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (" a\nb  c", "a", "b", "c")
    )
    if text_ids != sum(word_ids, []):
        raise ValueError(
            f"{path} encodes white space, so it cannot be applied word by word"
        )
    return tokenizer


def _build_word_table(words_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(word, count, ids)`` for each distinct word."""
    tokenizer_bc = words_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Spark task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in rebatch_by_bytes(batches, "word", 1 << 16):
            words = chunk["word"].to_numpy().tolist()
            encodings = tokenizer_bc.value.encode_batch_fast(
                words, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            yield from chunk.append_column("ids", ids).to_batches()

    word_counts_df = words_df.groupBy("word").count()
    return word_counts_df.mapInArrow(
        encode_words, "word string, count long, ids array<int>"
    )


def _select_frequent_words(word_table_df: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` short words, taking whole frequency buckets to avoid a sort."""
    bucket = F.floor(8 * F.log2("count"))
    short_words_df = word_table_df.filter(
        F.octet_length("word").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    cutoff_bucket = -1
    for bucket_id, bucket_size in sorted(
        short_words_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (max_words := max_words - bucket_size) < 0:
            cutoff_bucket = bucket_id
            break
    # Leading or trailing whitespace produces an empty word when a text is split.
    empty_word_df = word_table_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.array()
    )
    return (
        short_words_df.filter(bucket > cutoff_bucket)
        .select("word", "ids")
        .union(empty_word_df)
    )


def _find_rare_word_positions(
    batches: Iterable[pa.RecordBatch], frequent_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Anti-join each document's words against ``frequent_words``, keeping their positions."""
    for docs in _split_batches_by_size(
        batches, lambda batch: pc.binary_length(batch["text"])
    ):
        words = pc.ascii_split_whitespace(docs["text"])
        rare_idx = np.flatnonzero(
            pc.index_in(words.flatten(), frequent_words["word"]).is_null()
        )
        doc_idx = _list_offsets(words).searchsorted(rare_idx, side="right") - 1
        yield pa.record_batch(
            {
                "key": docs["key"].take(doc_idx),
                "place": rare_idx - _list_offsets(words)[doc_idx],
                "word": words.flatten().take(rare_idx),
            }
        )


def _compress_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", 1)
    for docs in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
        compressed = [
            codec.compress(text, asbytes=True) for text in docs["text"].to_pylist()
        ]
        yield from docs.set_column(1, "text", pa.array(compressed)).to_batches()


def _assemble_token_ids(
    batches: Iterable[pa.RecordBatch], frequent_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    decompress = partial(pa.Codec("zstd").decompress, asbytes=True)
    for docs in _split_batches_by_size(batches, lambda batch: batch["size"]):
        contents = map(decompress, docs["text"].to_pylist(), docs["size"].to_pylist())
        words = pc.ascii_split_whitespace(
            pa.array(contents, pa.binary()).view(pa.string())
        )
        match_idx = pc.index_in(words.flatten(), frequent_words["word"])
        # Fill unmatched positions from the documents' rare words, in order.
        lookup_idx = match_idx.fill_null(-1).to_numpy().copy()
        lookup_idx[lookup_idx < 0] = len(frequent_words) + np.arange(
            match_idx.null_count
        )
        ids_per_word = pa.concat_arrays(
            [*frequent_words["ids"].chunks, docs["rare"].flatten()]
        ).take(lookup_idx)
        ids = ids_per_word.flatten()
        offsets = ids_per_word.offsets.to_numpy()[_list_offsets(words)]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, ids),
                "packed": list(
                    map(bytes, np.split(ids.to_numpy().astype("<u4"), offsets[1:-1]))
                ),
            }
        )


def _decode_token_ids(
    batches: Iterable[pa.RecordBatch], vocab_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    for docs in _split_batches_by_size(
        batches, lambda batch: pc.binary_length(batch["packed"])
    ):
        ids = [
            np.frombuffer(packed or b"", "<i4") for packed in docs["packed"].to_pylist()
        ]
        match_idx = pc.index_in(np.concatenate(ids), vocab_table["id"])
        offsets = np.cumsum([0, *map(len, ids)])
        offsets -= np.searchsorted(np.flatnonzero(match_idx.is_null()), offsets)
        tokens = vocab_table["piece"].take(match_idx.drop_null()).combine_chunks()
        decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        yield docs.append_column("decoded", decoded)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the total length."""
    return np.append(0, pc.list_value_length(lists)).cumsum()


def _split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    row_bytes_fn: Callable[[pa.RecordBatch], pa.Array],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            row_bytes_fn(batch).fill_null(0).to_numpy().cumsum() // _MAX_BATCH_BYTES
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)
    pa.default_memory_pool().release_unused()
