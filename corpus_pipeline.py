"""Pipeline that turns raw documents into training shards using the `tripmart.llm` operators.

Every stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last return the `documents` columns and pass through any extra
columns, regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.decontamination import decontaminate
from tripmart.llm.frames import read_table, store
from tripmart.llm.language_id import filter_identified, train_language_models
from tripmart.llm.mixing import cyclic_weights, mix_sources
from tripmart.llm.queries import MAX_COPIES, MIX_SCALE, SOURCE_WEIGHTS, shard_report
from tripmart.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus's labelled languages.

    Null texts, texts with no letters and ties between languages are dropped. Rows with a null `lang`
    are excluded from training but still classified. Duplicate rows are kept or dropped together.
    """
    return filter_identified(docs, train_language_models(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    All texts with no words, including nulls, form one cluster. Null ids sort last, and duplicate
    rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have an n-gram overlap with a benchmark item.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    Texts with no words are dropped. A null source is treated as a separate source, and duplicate
    rows each get the same number of copies.
    """
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_COPIES
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row of the mixed corpus to a shard and a slot within that shard.

    Each row gets its own slot, even if its id is null or duplicated. Null text is treated as empty.
    """
    return shard_report(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).df
    return docs
