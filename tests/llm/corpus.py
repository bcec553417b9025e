"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, create_df
from touchline import crosscheck

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "size",
    "score",
    "kept",
    "block",
    "spans",
    "place",
    "a.b",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate a deterministic sequence of random words, distinct for each seed."""
    rng = Random(str(seed))
    syllables = "ka lo mi ne ru sa té vo wü xi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, empty/long texts, ties and duplicate texts/rows."""
    base_text = generate_text("base", 120)
    long_text = generate_text("long", 30_000)
    texts = [
        *[
            None,
            None,
            "",
            " ",
            "\t\r\n",
            "one",
            "ONE",
            "two words",
            "Ünï 😀 x\0y",
            "ünï 😀 x\0y",
        ],
        *[
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", " \n"),
            f" {base_text}",
            replace_random_words(base_text, 1, 0),
        ],
        *[
            long_text,
            f"{long_text} and mail to last@word.example",
            "z" * 20_000,
            "7" * 20_000,
        ],
        *[generate_text(n, 20 + 7 * n) for n in range(12)],
    ]
    rows = [
        (3 * n - 9, text, [None, "", "b", "B", "é"][n % 5])
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        rows[-1],
        rows[0],
        (rows[-2][0], generate_text("same id", 40), "b"),
    ]
    rows += [
        (None, base_text, "b"),
        (None, generate_text("no id", 30), None),
        (None, None, None),
    ]
    return [
        *rows,
        (2**63 - 1, base_text, "b"),
        (-(2**63), generate_text("first", 9), "b"),
    ]


def edge_case_pages() -> list[tuple]:
    """Return (page_id, url, html) rows with payload sizes around the WARC revisit threshold."""
    adversarial_html = "é" * 600 + "\r\n\r\nWARC/1.1\r\nPK\5\6"
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        adversarial_html,
        adversarial_html,
        adversarial_html,
    ]
    urls = [None, "", "http://a.example/", "http://a.example/ä b\r\nWARC-Type: fake"]
    rows = [
        (n - 2, urls[n % 4], html)
        for n, html in enumerate([*bodies, generate_text(0, 400_000)])
    ]
    return [
        *rows,
        rows[4],
        rows[5],
        (None, None, adversarial_html),
        (None, None, "y" * 1000),
        (0, "", "id"),
    ]


def write_corpus(
    data_dir: Path, documents: Sequence[tuple] = (), pages: Sequence[tuple] = ()
) -> str:
    """Write the corpus tables as Parquet, adding ``CONFLICTING_COLUMNS``, and return the directory."""
    labels = [(row[0], n % 3 > 0, n % 4 == 0) for n, row in enumerate(documents)]
    labels = [(doc_id, int(quality), int(toxic)) for doc_id, quality, toxic in labels]
    labels += [(row[0], None, None) for row in documents[:3]] + [
        (10**9, 1, 1)
    ] * bool(documents)
    tables = {
        "documents": (
            {"doc_id": "int64", "text": "string", "source": "string"},
            documents,
        ),
        "labels": ({"doc_id": "int64", "quality": "int32", "toxic": "int32"}, labels),
        "pages": ({"page_id": "int64", "url": "string", "html": "string"}, pages),
    }
    for name, (columns, rows) in tables.items():
        extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "string")
        records = [dict(zip(columns, row)) | extra_columns for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns | extra_columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns and rows as the DuckDB reference query."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(crosscheck.statement(query_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
