"""Select a bounded sample of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    when,
    xxhash64,
)

from touchline.functions.columns import not_null
from touchline.llm.expressions import null_to_empty


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


@dataclass(frozen=True)
class TrainingSample:
    """A reproducible random sample of whole texts, capped by ``max_documents`` and ``max_bytes``.

    Only the sample is collected to the driver. Scoring always covers every document.
    """

    max_documents: int = 6000
    max_bytes: int = 20 << 20
    seed: int = 0

    def draw(
        self, documents_df: DataFrame, labels_df: DataFrame
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the sampled texts and a mask of positive labels. ``labels_df`` is (doc_id, 0 or 1).

        Rows are deduplicated. Null IDs, null labels and documents with conflicting labels are
        excluded. A text that exceeds the remaining byte budget is skipped, never truncated.
        """
        consistent_label = when(F.min("label") == F.max("label"), F.max("label"))
        valid_labels_df = (
            labels_df.toDF("doc_id", "label")
            .filter(not_null("doc_id", "label"))
            .groupBy("doc_id")
            .agg(consistent_label.cast("int").alias("label"))
            .filter(col("label").isin(0, 1))
        )
        text = null_to_empty("text")
        sample_key = xxhash64(lit(self.seed), "doc_id", text).alias("lot")
        sizes_df = documents_df.select(
            "doc_id", sample_key, octet_length(text).alias("bytes")
        ).distinct()
        candidates_df = (
            sizes_df.join(valid_labels_df, "doc_id")
            .orderBy("lot")
            .limit(self.max_documents)
        )

        labels_by_key = {}
        remaining_bytes = self.max_bytes
        for row in candidates_df.collect():
            if row.bytes <= remaining_bytes:
                labels_by_key[row.lot] = row.label
                remaining_bytes -= row.bytes
        keys_table = pa.table({"lot": pa.array(list(labels_by_key), pa.int64())})
        keys_df = broadcast(documents_df.sparkSession.createDataFrame(keys_table))
        texts_df = (
            documents_df.select(sample_key, text.alias("text"))
            .join(keys_df, "lot")
            .distinct()
        )
        sample = texts_df.toArrow().sort_by("lot")
        is_positive = np.array(
            [labels_by_key[key] for key in sample["lot"].to_pylist()], bool
        )
        return sample["text"].combine_chunks(), is_positive
