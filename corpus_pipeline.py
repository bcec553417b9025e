"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last return whole rows with the input schema. Null texts are treated as empty, extra
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from touchline.llm import bpe, exact_dedup, mixing, queries
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.tables import read_repartitioned
from touchline.sources.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    score = queries.quality_classifier(spark, sf_dir).score("text")
    return docs.filter(score >= queries.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last)."""
    return exact_dedup.deduplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Texts without words are not clustered."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row zero, one or two times according to the mix plan, preserving its id."""
    return mixing.apply_mix_plan(docs, queries.training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning doc_id, token_ids and n_tokens."""
    encoded_df = bpe.encode_documents(docs, queries.vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    *selection_stages, (_, final_stage) = STAGES
    with workspace(spark) as save:
        docs = read_repartitioned(spark, sf_dir)
        for _, stage in selection_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
