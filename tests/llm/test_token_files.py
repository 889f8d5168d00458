"""Tests for the rANS entropy coder and the token file format."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_text
from vaxtally.llm import rans, token_files
from vaxtally.llm.corpus import resolve_tokenizer_path


def zipf_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 50_000


@pytest.mark.parametrize(
    "ids",
    [
        *(
            zipf_ids(count)
            for count in (1, 31, 33, rans.BLOCK_IDS, 2 * rans.BLOCK_IDS + 5)
        ),
        np.full(40_000, 7),
        np.arange(200_000),
    ],
    ids=len,
)
def test_rans_round_trips_token_ids(ids):
    table = rans.fit_table(ids)
    decoded = rans.decode(rans.encode(ids, table), rans.read_table(table.to_bytes()))
    assert np.array_equal(decoded, ids)


def test_blocks_decode_independently_and_compress_near_entropy_limit():
    ids = zipf_ids(100_000)
    table = rans.fit_table(ids)
    blocks = rans.encode(ids, table)

    ids_by_block = np.split(ids, range(rans.BLOCK_IDS, len(ids), rans.BLOCK_IDS))
    assert np.array_equal(rans.decode([blocks[2]], table), ids_by_block[2])
    assert np.array_equal(
        rans.decode(blocks[::-1], table), np.concatenate(ids_by_block[::-1])
    )
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert (
        sum(len(block.words) + len(block.checkpoint) for block in blocks)
        < 1.02 * entropy_bytes
    )


@pytest.mark.parametrize("part", ["words", "checkpoint"])
def test_decode_rejects_corrupted_block(part):
    ids = zipf_ids(5000)
    [block] = rans.encode(ids, rans.fit_table(ids))
    # Simulate corruption by flipping a bit or dropping a byte.
    original = getattr(block, part)
    for corrupted in (bytes([original[0] ^ 1]) + original[1:], original[1:]):
        with pytest.raises(ValueError, match="damaged"):
            rans.decode([block._replace(**{part: corrupted})], rans.fit_table(ids))


def test_frames_form_contiguous_stream_and_read_rejects_corrupted_index(
    spark, tmp_path
):
    texts = [f"  {random_text(seed, 200)}\n" for seed in range(60)]
    path = str(tmp_path / "ids")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    token_files.write(
        documents(spark, texts), path, tokenizer_path, 50256, frame_text_bytes=2000
    )

    rows = token_files.read(spark, path).orderBy("start").collect()
    expected = [
        [*encoding.ids, 50256]
        for encoding in map(Tokenizer.from_file(tokenizer_path).encode, texts)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start for row in rows[1:]] == np.cumsum(list(map(len, expected)))[
        :-1
    ].tolist()

    # Simulate index corruption by shifting every frame's start offset.
    frames_df = spark.read.parquet(f"{path}/frames")
    assert frames_df.count() > frames_df.select("shard").distinct().count() > 1
    frames_df.withColumn("start", col("start") + 1).write.parquet(
        str(tmp_path / "bad/frames")
    )
    (tmp_path / "bad/manifest.json").write_text(
        (tmp_path / "ids/manifest.json").read_text()
    )
    with pytest.raises(PythonException, match="index of shard"):
        token_files.read(spark, str(tmp_path / "bad")).collect()
