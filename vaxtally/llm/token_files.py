"""Write a corpus as a single stream of entropy-coded token ids and read it back in parallel.

The output directory contains ``frames``, a Parquet dataset with one shard (a range of documents)
per file, and ``manifest.json``, which is written last and records each shard's offset in the
stream. A frame is one row holding a few megabytes of complete documents:

- ``shard`` and ``start``: the shard and the offset of the frame's first token id within it.
- ``doc_ids`` and ``lengths``: the document index. ``index_crc32`` is a checksum of all four fields.
- ``frequencies`` and ``blocks``: the frequency table and blocks from :mod:`vaxtally.llm.rans`.

Files go through Spark's output committer, so failed or retried tasks leave no partial output.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from vaxtally import filesystem
from vaxtally.llm import rans
from vaxtally.llm.batches import (
    MEGABYTE,
    BoundedCache,
    byte_view,
    concatenate_lists,
    lengths_to_offsets,
    cache_per_worker,
    rebatch,
    strings_from_bytes,
)
from vaxtally.llm.corpus import text_or_empty
from vaxtally.llm.fingerprints import Words, split_words
from vaxtally.operators.ranking import sort_with_salt

FORMAT = "rans-frames-1"
FRAME_TEXT_BYTES = 6 * MEGABYTE

_PROBE_TEXT = "Two  Words, one.\nIt's e.g. 12, x_1... Über\tall."

_FRAME_SCHEMA = (
    "shard int, start long, doc_ids array<long>, lengths array<long>, index_crc32 long, "
    "frequencies binary, "
    "blocks array<struct<n_ids int, checkpoint binary, words binary, crc32 long>>"
)

# Blocks are already compressed. Rows are large, so check the page size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * MEGABYTE),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    frame_text_bytes: int = FRAME_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids sorted by ``doc_id``.

    ``by_word`` requires a tokenizer that ignores case, drops whitespace, and splits letters from
    punctuation. It produces the same ids several times faster by encoding each distinct word once
    per process. A tokenizer that gives different ids on a probe text is rejected.

    Null or empty text is encoded as just ``end_id``. Null document ids sort last, ties are broken
    by a hash of the text, and duplicate rows are kept. Other columns are ignored. Empty input
    produces a directory that reads back as empty. ``path`` must not already contain frames.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, _Encoder, Path(tokenizer_path).read_text("utf-8"), by_word
    )
    schema = to_arrow_schema(StructType.fromDDL(_FRAME_SCHEMA))

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch(batches, frame_text_bytes):
            encoded = get_encoder().encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            freq_table = rans.fit_table(token_ids)
            frame = {
                "shard": batch["shard"][0].as_py(),
                "start": start,
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": (np.diff(offsets) + 1).tolist(),
                "frequencies": freq_table.to_bytes(),
                "blocks": [
                    block._asdict() for block in rans.encode(token_ids, freq_table)
                ],
            }
            yield pa.RecordBatch.from_pylist(
                [frame | {"index_crc32": _index_crc32(frame)}], schema
            )
            start += len(token_ids)

    texts = docs.select(text_or_empty().alias("text"), col("doc_id").cast("long"))
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    shards = sort_with_salt(texts, sort_keys).withColumn("shard", spark_partition_id())
    shards.mapInArrow(encode_frames, _FRAME_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/frames")

    lengths = _read_frames(spark, path).select(
        "shard", explode("lengths").alias("length")
    )
    shard_sizes = dict(lengths.groupBy("shard").sum("length").collect())
    ordered_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)
    )
    *shard_starts, n_ids = accumulate(ordered_sizes, initial=0)
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "n_ids": n_ids,
        "shard_starts": shard_starts,
    }
    filesystem.publish_text(spark, f"{path}/manifest.json", json.dumps(manifest))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, stream offset ``start`` and token ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers and includes the end id. A
    corrupt frame fails the job.
    """
    manifest = json.loads(filesystem.read_text(spark, f"{path}/manifest.json"))
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} is in the unknown format {manifest['format']}")
    shard_starts = np.array(manifest["shard_starts"], np.int64)

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            blocks = [rans.Block(**block) for block in frame["blocks"]]
            token_ids = rans.decode(blocks, rans.read_table(frame["frequencies"]))
            offsets = lengths_to_offsets(frame["lengths"])
            if _index_crc32(frame) != frame["index_crc32"] or offsets[-1] != len(
                token_ids
            ):
                raise ValueError(
                    f"A document index of shard {frame['shard']} is damaged"
                )
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": shard_starts[frame["shard"]]
                    + frame["start"]
                    + offsets[:-1],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }
            )

    return _read_frames(spark, path).mapInArrow(
        decode_frames, "doc_id long, start long, ids binary"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _index_crc32(frame: dict) -> int:
    index = [frame[name] for name in ("shard", "start", "doc_ids", "lengths")]
    return zlib.crc32(json.dumps(index).encode())


class _Encoder:
    """Per-worker tokenizer wrapper with an optional word-level cache."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = BoundedCache(self._encode_words) if by_word else None
        if self.encode(pa.array([_PROBE_TEXT])) != self._encode_whole(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError(
                "This tokenizer gives other ids word by word; leave by_word off"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.memo is None:
            return self._encode_whole(texts)
        words = _normalize_words(texts)
        return concatenate_lists(self.memo(words.strings), words.offsets)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        # Encode one text at a time to stay on the task's core; a batch call would spawn threads.
        encode = self.tokenizer.encode
        encoded = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Those with only ASCII letters skip normalization and pre-tokenization."""
        encode = self.tokenizer.encode
        tokenize = self.tokenizer.model.tokenize
        encoded = [
            (
                [token.id for token in tokenize(word.lower())]
                if word.isascii() and word.isalpha()
                else encode(word, add_special_tokens=False).ids
            )
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(encoded, pa.list_(pa.int32()))


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into words, normalized to reduce the number of distinct values.

    Lowercases each word's first letter and splits before a period or comma that follows a letter.
    """
    words = split_words(texts)
    data, word_offsets = byte_view(words.strings)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[word_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    lowercased = data | (is_boundary[:-1] & is_letter).view(np.uint8) * 0x20
    return Words(
        strings_from_bytes(lowercased, offsets),
        np.searchsorted(offsets, word_offsets[words.offsets]),
    )
