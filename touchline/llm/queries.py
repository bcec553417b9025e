"""Corpus processing jobs, each running over a full table in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) for
a subset of the documents, and ``pages`` (page_id, url, html).
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha1,
    sha2,
    size,
    struct,
    transform,
    when,
)

from touchline.llm import (
    bpe,
    exact_dedup,
    mixing,
    passages,
    pii,
    warc_reader,
    warc_writer,
)
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.quality import QualityClassifier
from touchline.llm.tables import read_repartitioned, read_table
from touchline.llm.toxicity import ToxicityTagger
from touchline.llm.training import in_fold
from touchline.operators.joins import join_lookup
from touchline.sources.files import Location
from touchline.sources.scratch import materialize, new_scratch_path

MIN_QUALITY = 0.7

_MIN_TOXICITY = 0.5
_TOXICITY_TEST_FOLD = 5, 0
_QUALITY_TEST_FOLD = 4, 2
_SOURCE_WEIGHTS = 3, 1, 2
_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_BASIC_PII_KINDS = "email", "ip", "card", "phone"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, and whether it was held out of training."""
    held_out = in_fold(*_TOXICITY_TEST_FOLD).alias("held_out")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    tagger = ToxicityTagger.fit(read_table(spark, data_dir, "documents"), labels)
    tagged_df = read_repartitioned(spark, data_dir).select(
        "doc_id", tagger.tag("text").alias("tags")
    )
    predicted = (col("tags.score") >= _MIN_TOXICITY).cast("int").alias("predicted")
    return tagged_df.select("doc_id", held_out, "tags.score", predicted, "tags.spans")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    components = JaccardJoin().components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as kind:start:end, with counts and a digest of the four basic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_repartitioned(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASIC_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*_BASIC_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("max_score"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC packages, read them back and return each page's record metadata.

    A revisit record reports the size and SHA-1 of the response it refers to. If ``target`` is
    omitted, the packages are temporary and last for the lifetime of the application.
    """
    if target is None:
        target = new_scratch_path(spark, "archive")
        Location(spark, target).create_temporary_folder()
    packages = warc_writer.write_packages(
        read_repartitioned(spark, data_dir, "pages"), target
    )
    records = warc_reader.read_records(warc_reader.read_index(packages))
    payload = struct(
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    response_id = coalesce("refers_to_record", "record_id").alias("holder")
    metadata_df = materialize(
        records.select("page_id", "record_type", response_id, payload.alias("payload"))
    )
    is_revisit = col("record_type") == "revisit"
    responses_df = metadata_df.filter(~is_revisit).select(
        "holder", col("page_id").alias("id"), "payload"
    )
    return join_lookup(
        metadata_df.drop("payload"), responses_df.distinct(), ["holder"]
    ).select(
        "page_id",
        "payload.*",
        "record_type",
        when(is_revisit, col("id")).alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""

    def sha256(data: bytes) -> bytes:
        return hashlib.sha256(data).hexdigest().encode()

    return bpe.round_trip(
        read_repartitioned(spark, data_dir), vocabulary(tokenizer_dir), sha256
    ).select(
        "doc_id",
        "n_tokens",
        col("ids").cast("string").alias("ids_sha256"),
        col("decoded").cast("string").alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    return exact_dedup.group_duplicates(read_repartitioned(spark, data_dir)).drop(
        "row_key"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines, paragraphs, and passages of 25 or more words from each document."""
    documents = read_repartitioned(spark, data_dir)
    return passages.remove_repeats(
        documents, "sentence", min_words=25, passage_words=25
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``training_mix`` takes from each document."""
    plan = training_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, and whether it was held out of training."""
    score = quality_classifier(spark, data_dir).score("text")
    held_out = in_fold(*_QUALITY_TEST_FOLD).alias("held_out")
    scored_df = read_repartitioned(spark, data_dir).select(
        "doc_id", held_out, score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the quality labels in ``data_dir``, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_QUALITY_TEST_FOLD))
    documents = read_table(spark, data_dir, "documents")
    return QualityClassifier.fit(documents, labels.select("doc_id", "quality"))


def training_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words in at most two epochs, with source weights cycling 3, 1, 2."""
    weights = mixing.assign_cyclic_weights(documents, _SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, budget=1.5, max_epochs=2)


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {_RANK_FILE}")
    return bpe.Vocabulary.from_rank_file(os.path.join(directory, _RANK_FILE))
