"""Read and write a tokenised corpus as shards of token ids in document order, each compressed as a Re-Pair grammar.

The directory holds two Parquet tables. ``shards`` has one row per shard: its document ids and lengths, and the
grammar's bit-packed rules, expansion lengths and final sequence. Each shard records its ``offset`` within the partition
(``part``) written by one task, and ``parts`` maps each partition to its start offset in the global token stream.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    spark_partition_id,
    when,
)
from tokenizers import Tokenizer

from captionmill.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    slice_by_size,
    to_list_array,
)
from captionmill.llm.re_pair import Grammar, pack, unpack
from captionmill.llm.stages import Columns, flat_map, cache_per_worker, sanitize_text
from captionmill.llm.tables import join_materialized, deduplicate_by_id
from captionmill.llm.texts import WordCache, encode_by_word, from_bytes, to_bytes
from captionmill.llm.vocabularies import read_vocabulary
from captionmill.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<int>, "
    "alphabet int, rules binary, expansion_lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start bigint"
# Each row is a whole shard, so Parquet must check sizes after every row. Small row groups also help random access.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order to a new ``path``.

    Each shard holds whole documents totalling about ``shard_bytes`` of text. The output is published atomically.

    A null or empty text produces only ``end_id``. Rows are deduplicated by id, keeping the lexicographically greatest
    text. Rows with a null id come last, ordered by text. Other columns are ignored. Empty input produces a directory
    with no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"output exists already: {path}")
    get_encoder = cache_per_worker(
        spark, TokenEncoder, read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER).decode()
    )
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    sorted_docs = texts.orderBy(
        asc_nulls_last("doc_id"), when(col("doc_id").isNull(), col("text"))
    )
    # Each task attempt gets its own copy of this counter, so retries start from zero.
    token_counts = Counter()

    def compress_shard(
        part_ids: pa.Array, doc_ids: pa.Array, texts: pa.Array
    ) -> Iterator[Columns]:
        ids, offsets = from_list_array(get_encoder().encode(texts))
        grammar = Grammar.of(np.insert(ids, offsets[1:], end_id))
        part = part_ids[0].as_py()
        header = (
            part,
            token_counts[part],
            len(ids) + len(texts),
            doc_ids.to_pylist(),
            (np.diff(offsets) + 1).tolist(),
        )
        token_counts[part] += len(ids) + len(texts)
        body = (
            grammar.alphabet,
            pack(grammar.rules),
            pack(grammar.lengths),
            pack(grammar.sequence),
        )
        yield [[value] for value in (*header, *body)]

    partitioned_docs = sorted_docs.select(
        spark_partition_id().alias("part"), "doc_id", "text"
    )
    shards = flat_map(partitioned_docs, _SHARD_SCHEMA, compress_shard, shard_bytes)
    shards_with_bounds = shards.withColumns(
        {"first_id": array_min("doc_ids"), "last_id": array_max("doc_ids")}
    )
    with files.StagedOutput(spark, path) as staging:
        shards_with_bounds.write.options(**_PARQUET_OPTIONS).parquet(
            f"{staging.path}/shards"
        )
        part_sizes = (
            _read_shards(spark, staging.path)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        # The unpartitioned window is safe because it only sees one row per write task.
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{staging.path}/parts"
        )
        staging.publish()


def read_token_files(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian int32 bytes).

    ``doc_range`` limits the result to an inclusive range of document ids. Other shards are skipped using Parquet
    statistics, and only the symbols of matching documents are expanded within a shard.
    """
    shards = _read_shards(spark, path)
    if doc_range:
        shards = shards.filter(
            (col("last_id") >= doc_range[0]) & (col("first_id") <= doc_range[1])
        )
    joined = join_materialized(
        shards,
        spark.read.schema(_PART_SCHEMA).parquet(files.escape_glob(f"{path}/parts")),
        "part",
    )

    def decompress_shards(*columns: pa.Array) -> Iterator[Columns]:
        for start, doc_ids, doc_lengths, alphabet, *packed in zip(*columns):
            rules, lengths, sequence = (unpack(value.as_py()) for value in packed)
            grammar = Grammar(alphabet.as_py(), rules.reshape(-1, 2), lengths, sequence)
            first, stop = 0, len(doc_ids)
            if doc_range:
                non_null_ids = doc_ids.values.drop_null().to_numpy()
                first = np.searchsorted(non_null_ids, doc_range[0])
                stop = np.searchsorted(non_null_ids, doc_range[1], "right")
            offsets = lengths_to_offsets(doc_lengths.values.to_numpy())[
                first : stop + 1
            ]
            ids = grammar.expand(offsets[0], offsets[-1]).astype("<i4", copy=False)
            id_bytes = from_bytes(ids, 4 * (offsets - offsets[0]), pa.binary())
            yield doc_ids.values[first:stop], start.as_py() + offsets[:-1], np.diff(
                offsets
            ), id_bytes

    start = (col("part_start") + col("offset")).alias("start")
    grammars = joined.select(
        start,
        "doc_ids",
        "doc_lengths",
        "alphabet",
        "rules",
        "expansion_lengths",
        "sequence",
    )
    return flat_map(
        grammars,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        decompress_shards,
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{_SHARD_SCHEMA}, first_id bigint, last_id bigint"
    ).parquet(files.escape_glob(f"{path}/shards"))


class TokenEncoder:
    """Encodes batches of texts using the ``tokenizers`` library, without adding special tokens.

    A plain byte-level BPE never merges across word boundaries, so each distinct word is encoded once and cached.
    Any other tokenizer encodes the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_plain_byte_bpe(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._memo = WordCache(self._encode_words, max_bytes=48 << 20)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memo:
            return encode_by_word(texts, _find_token_boundaries, self._memo)
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then use token byte lengths to split the ids by word."""
        offsets = to_bytes(words)[1]
        word_array = words.to_numpy(zero_copy_only=False)
        batches = [
            word_array[batch_slice].tolist()
            for batch_slice in slice_by_size(np.diff(offsets), 1 << 11)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(
            [token for encoding in encodings for token in encoding.ids], np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", ())
        )
    )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed token starts: a space or newline after non-whitespace, or ``.``/``,`` after an ASCII letter."""
    is_boundary = np.zeros(len(data), bool)
    before_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    maybe_space = (
        (before_previous == 0xC2)
        | (before_previous == 0x9A)
        | (before_previous & 0xFE == 0x80)
    )
    after_word = (previous > 0x20) & ~maybe_space
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary[2:] = after_word & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[2:] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary
