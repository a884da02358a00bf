"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

from pyspark.sql.types import StructType

from tripmart.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 345 !!! ###",
    "no break em space \x1c\x85 stay words",
    "ÄÖÜ İ ß 日本語のテキスト 🙂🙂 \x00 nul",
    "line\nline\n\nline\r\nline\r\n \n \n",
    "a" * 700,
    "ab " * 400,
    "x" * 5000 + " tail",
]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with three partitions, filling omitted columns with nulls."""
    return create_local_df(spark, rows, StructType.fromDDL(schema)).repartition(3)


def make_documents(spark, texts):
    return table(spark, enumerate(texts))


def random_text(seed, words, vocabulary=2000):
    """Generate a reproducible text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(words))


def word(word_id):
    return "".join("bdfgklmnrs"[int(d)] + "aeiou"[int(d) % 5] for d in str(word_id))


def collect_sorted_by_id(df):
    """Collect the rows sorted by `doc_id`, which is assumed to be unique."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_texts(spark, data_dir, table_name="documents"):
    return [
        row.text
        for row in spark.read.parquet(f"{data_dir}/{table_name}.parquet").collect()
    ]
