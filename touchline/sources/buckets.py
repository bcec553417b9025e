"""Bucketing for growing tables, so that incremental updates rewrite few rows.

The bucket layout is persisted in the store's metadata (``notes``) on the first write.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod

from touchline.sources.store import TableStore, collect_bucket_ids

_MATCHES_PER_BUCKET = "spark.touchline.matchesPerBucket", "2048"
_MIN_EDITION_BUCKETS = 16


def match_bucket(store: TableStore) -> Column:
    """Bucket by match number range. New matches add buckets, so bucket size stays bounded."""
    bucket_width = store.notes.setdefault(
        "matches_per_bucket", _get_matches_per_bucket(store)
    )
    return call_function("div", col("match_no"), lit(bucket_width))


def edition_bucket(store: TableStore, matches: DataFrame) -> Column:
    """Bucket by edition, with one extra bucket for rows without an edition.

    The number of buckets is fixed by the size of ``matches`` on the first load.
    """
    if "edition_buckets" not in store.notes:
        required_buckets = math.ceil(matches.count() / _get_matches_per_bucket(store))
        store.notes["edition_buckets"] = max(_MIN_EDITION_BUCKETS, required_buckets)
    num_buckets = store.notes["edition_buckets"]
    edition_hash = F.hash("competition_id").cast("bigint") + col("year")
    return coalesce(pmod(edition_hash, lit(num_buckets)), lit(num_buckets))


def upsert(
    store: TableStore,
    table_name: str,
    updates: DataFrame,
    bucket: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the affected buckets by applying ``merge_fn`` to their existing and new rows."""
    if table_name in store:
        updates = updates.unionByName(
            store.read_buckets(table_name, collect_bucket_ids(updates, bucket))
        )
    store.replace_buckets(table_name, merge_fn(updates), bucket)


def _get_matches_per_bucket(store: TableStore) -> int:
    return int(store.spark.conf.get(*_MATCHES_PER_BUCKET))
