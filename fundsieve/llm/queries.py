"""Predefined reports over a directory of corpus tables. Each runs one operator over a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.llm.bpe import BytePairTokenizer
from fundsieve.llm.frames import store, utf8
from fundsieve.llm.jaccard_join import JaccardJoin
from fundsieve.llm.mixing import mix
from fundsieve.llm.neighbours import nearest_neighbours
from fundsieve.llm.quality import CoTraining
from fundsieve.llm.recipe import MIXTURE, NUM_SHARDS, TOKENIZER_FILE
from fundsieve.llm.secret_scan import BASE_RULES, find_secrets
from fundsieve.llm.sharding import assign_shards
from fundsieve.llm.suffix_dedup import remove_duplicate_substrings

_ID_BYTES = 8


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def training_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents sampled for the training mixture, one row per document and epoch."""
    sampled_df = mix(read_corpus_table(spark, sf_dir, "documents"), MIXTURE)
    return sampled_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer.from_file(spark, TOKENIZER_FILE)
    encoded_df = read_corpus_table(spark, sf_dir, "documents").withColumn(
        "tokens", tokenizer.round_trip("text", pack=True)
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(tokens.ids) div 4 AS n_tokens",
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin(words=3, threshold=0.9).components(
        read_corpus_table(spark, sf_dir, "documents")
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, and identical texts are co-located."""
    text = utf8("text")
    records = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    columns = {
        "size": F.col("size"),
        "group": F.col("digest"),
        "order": F.col("doc_id"),
    }
    return assign_shards(
        store(records, "record-sizes"), NUM_SHARDS, **columns
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report removal counts and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text"), 50
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, keep flag, and content and metadata scores."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = CoTraining().fit(documents, read_corpus_table(spark, sf_dir, "labels"))
    return model.score(documents).selectExpr(
        "doc_id",
        "quality.score",
        "quality.score >= 0.5 AS keep",
        "quality.content AS content_score",
        "quality.metadata AS metadata_score",
    )
