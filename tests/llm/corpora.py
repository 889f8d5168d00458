"""Small test corpora. All texts, URLs and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "Score held_out lang_pred secrets redacted n_words n_removed kept ids start shard count words "
    "group text_key component_id contaminated n_items host path rule verdict document identity "
    "trusted buckets features suspects seed row draw place label own_0 _result _key _measures "
    "_score _document _repeats _task with.dot"
).split()

URLS = [
    None,
    "",
    "example.com/en/1",
    "casino.example.org/",
    "://",
    "https://example.com",
    "https://example.com?x=/en/",
    "HTTPS://WWW.Example.COM/en/A",
    "https://a.www.example.com/en/#b",
    "https://awww.example.com/en/",
    "https://myexample.com/en/",
    "https://example.com/EN/",
    "https://example.com:80/en/",
    "http://net/es/",
    "http://İ.ÄB.NET/fr/é?q",
    "http://internet/fr/",
    "http://a.org/?to=http://b.net/es/",
    "http://a\nb.net/es/\n",
    "http://Free-Bets.example.org/",
    "http://alphabets.example.org/downloads",
    "http://casino.example.com/de/",
    "http://city.example.org/adult-education/",
]


def random_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(n).translate(str.maketrans("0123456789", "tonisralue")) for n in word_ids
    )


def make_unique_words(prefix: str, n_words: int) -> str:
    """Build a text of ``n_words`` distinct words with a common prefix."""
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    """Alter the words at the given positions by prefixing them with ``x``."""
    return " ".join(
        f"x{word}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. Ids default to 0, 1, 2 and so on."""
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS["documents"])
    ).repartition(3)


def awkward_corpus() -> dict[str, list[dict]]:
    """Build an edge-case corpus.

    It has nulls in every column, empty and very long texts, ties, and duplicate texts and rows.
    """
    benchmark_text = random_text(1, 30)
    passage = random_text(2, 60)
    original = random_text(3, 200)
    texts = [
        *(random_text(100 + seed, 80) for seed in range(30)),
        *[
            None,
            None,
            "",
            " \t\n\v\f\r",
            "123 !?",
            "one",
            "One\tword",
            "one word",
            "\0",
        ],
        "Ünï code stays\x1cwhole\x85 İ ſecret=abcdefg ▁ 😀 é 漢字 <|endoftext|>'s",
        *[
            original,
            original,
            original.upper(),
            replace_words(original, 50),
            replace_words(original, 50, 99),
        ],
        f"{random_text(4, 70)} {passage}",
        f"{passage}\n{random_text(5, 170)}\n{passage}\n\n\n \n \n",
        f"{random_text(6, 60)} {benchmark_text} {random_text(7, 20)}",
        f"{random_text(8, 60)} 😀 API_KEY' : 'deadbeef{'0f' * 12}' AKIA{'Q7' * 8} token=token = abcdefg",
        "spam # * $ % & | < > " * 30,
        "echo " * 3000,
        random_text(9, 60_000),
        "x" * 30_000,
    ]
    docs = [
        {
            "doc_id": n - 3,
            "text": text,
            "lang": ["aa", "bb", None][n % 3],
            "n_chars": n or None,
        }
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[0],
        docs[0],
        docs[30],
        docs[40],
        {"text": f"{passage} {random_text(10, 90)}"},
    ]
    labels = [
        {"doc_id": n, "quality": 1, "toxic": [0, None][n % 2]}
        for n in (*range(25), 0, 48)
    ]
    pages = [{"page_id": n or None, "url": url} for n, url in enumerate(URLS)]
    return {
        "documents": random.Random(0).sample(docs, len(docs)),
        "labels": [
            *labels,
            {"quality": 1},
            {"doc_id": 26},
            {"doc_id": 999, "quality": 1},
        ],
        "benchmark": [
            *[{"item_id": 1, "text": benchmark_text}] * 2,
            {"item_id": 2},
            {"text": "one word"},
        ],
        "pages": pages + pages[-2:],
    }


def write_corpus(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the corpus tables to ``data_dir``, adding ``CONFLICTING_COLUMNS`` to each."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["own"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
