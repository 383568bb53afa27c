"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage's output is checkpointed to Parquet, so losing an executor recomputes at most one stage.

Every stage processes the full text and accepts nulls in any column. The second stage removes duplicate rows. Extra
columns of any name are passed through until the last stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.llm.bpe import BytePairTokenizer
from fundsieve.llm.frames import store
from fundsieve.llm.jaccard_join import JaccardJoin
from fundsieve.llm.mixing import mixed_documents
from fundsieve.llm.quality import CoTraining
from fundsieve.llm.queries import read_corpus_table
from fundsieve.llm.recipe import MIXTURE, TOKENIZER_FILE
from fundsieve.llm.secret_scan import redact_secrets


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the co-trained quality classifier, including null and blank texts."""
    return (
        CoTraining()
        .fit(docs, read_corpus_table(spark, sf_dir, "labels"))
        .keep_good(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(words=5, threshold=0.8).deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights, with one row per epoch sampled. Documents with no words are dropped."""
    return mixed_documents(docs, MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and check that they decode to the original text. Null text has no tokens."""
    tokenizer = BytePairTokenizer.from_file(spark, TOKENIZER_FILE)
    return docs.withColumn("tokens", tokenizer.round_trip("text")).selectExpr(
        "doc_id",
        "lang",
        "source",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
