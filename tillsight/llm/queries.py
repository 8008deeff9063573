"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillsight.llm.exact_dedup import exact_duplicate_groups
from tillsight.llm.frames import text_or_empty
from tillsight.llm.mixing import MixingConfig, TemperatureWeighting, mixing_decisions
from tillsight.llm.near_dedup import near_duplicate_groups
from tillsight.llm.packing import PackingPlan, pack_documents
from tillsight.llm.search import quantize, top_inner_products
from tillsight.llm.secret_scan import RULES, Scanner, find_secrets
from tillsight.llm.sharding import assign_shards
from tillsight.llm.token_counts import count_tokens, load_piece_scores
from tillsight.llm.topics import length_and_topic
from tillsight.llm.toxicity import STANDARD_SETTINGS, score_toxicity
from tillsight.sources.readers import DataDirectory, read_table
from tillsight.storage.scratch import materialize

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_PLAN = PackingPlan(capacity=2048, end_id=1)
# Rebalancing is strongest for sources, weaker for languages and weakest for topics.
BALANCED_MIX = MixingConfig(
    {
        "source": TemperatureWeighting(0.5),
        "lang": TemperatureWeighting(0.7),
        "topic": TemperatureWeighting(0.9),
    },
    keep_share=0.6,
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, DataDirectory(spark, data_dir).path(table_name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def is_held_out() -> Column:
    """Flag the third of document ids whose labels are held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(
        docs.withColumn("text_crc32", crc32(text_or_empty())), num_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    piece_scores = load_piece_scores(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, piece_scores).select("doc_id", "n_tokens")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= STANDARD_SETTINGS.default_threshold)
        .cast("int")
        .alias("predicted"),
        col("threshold").alias("language_threshold"),
        col("toxic").alias("rejected"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), PACKING_PLAN
    )
    return pieces.drop("ids")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampling decision for the balanced mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    profiled = docs.select(
        "doc_id", "source", "lang", length_and_topic(spark).alias("profile")
    )
    metadata = materialize(profiled.select("doc_id", "source", "lang", "profile.*"))
    return mixing_decisions(metadata, BALANCED_MIX, tokens="n_words")


def nearest_embeddings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the top inner-product matches for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, count)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    rule_kinds = [rule.kind for rule in RULES]
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, Scanner(whole_matches=True)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a 75% Jaccard threshold."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
