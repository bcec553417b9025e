"""Build document row keys and join operator results back to the full rows.

Operators work on narrow tables and identify each document by its ``row_key``, so the texts are
shuffled at most once more, and null or duplicate ids are handled safely.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64

from touchline.operators.reshape import make_struct

ROW_KEY_DDL = "row_key struct<no_id: boolean, doc_id: bigint, content: bigint>"
ROW_KEY_TYPE = pa.struct(
    {"no_id": pa.bool_(), "doc_id": pa.int64(), "content": pa.int64()}
)


def row_key(content_cols: Sequence[str] = ("text",)) -> Column:
    """Build the key that identifies a document and sorts by id (nulls last), then content hash."""
    doc_id = col("doc_id").cast("bigint")
    content_hash = xxhash64(*map(xxhash64, content_cols))
    return make_struct(
        no_id=doc_id.isNull(), doc_id=doc_id, content=content_hash
    ).alias("row_key")


def select_rows_by_key(
    documents: DataFrame, keys_df: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one full row of ``documents`` for each ``row_key`` in ``keys_df``.

    Rows with the same key are deduplicated by keeping the one whose JSON encoding sorts first.
    """
    tiebreak_cols = [
        col("row")[name] for name in documents.columns if name not in content_cols
    ]
    key_window = Window.partitionBy("row_key").orderBy(to_json(struct(*tiebreak_cols)))
    deduplicated_df = (
        documents.select(row_key(content_cols), struct("*").alias("row"))
        .withColumn("place", row_number().over(key_window))
        .filter(col("place") == 1)
    )
    return deduplicated_df.join(keys_df.select("row_key"), "row_key").select("row.*")
