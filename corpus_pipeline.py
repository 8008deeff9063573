"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
checkpointed to shared storage, so losing an executor only recomputes tasks from one stage. Every
stage treats null text as empty, never truncates text, and returns empty output for empty input.
Extra columns, regardless of name, pass through all stages but the last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.exact_dedup import drop_exact_duplicates
from tillsight.llm.mixing import mix_documents
from tillsight.llm.near_dedup import drop_near_duplicates
from tillsight.llm.packing import assemble_sequences, pack_documents
from tillsight.llm.queries import (
    BALANCED_MIX,
    PACKING_PLAN,
    PACKING_TOKENIZER,
    read_corpus_table,
    is_held_out,
    tokenizer_file,
)
from tillsight.llm.toxicity import drop_toxic
from tillsight.session import open_session
from tillsight.storage.scratch import ScratchTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Each row is scored on its own text, regardless of ID. Null is treated as a separate language.
    """
    return drop_toxic(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Rows with no words or a null ID are always kept. Other rows are also deduplicated by ID.
    """
    return drop_near_duplicates(docs)


def balance_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    Null is a separate class. Rows with the same ID, including null, share one random draw.
    """
    return mix_documents(docs, BALANCED_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and split the token IDs into chunks assigned to training sequences.

    Empty text yields only the EOS token. Every row is packed, regardless of ID.
    """
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_PLAN)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchTable(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    args = parser.parse_args()
    packed_df = run(open_session("corpus-pipeline"), args.data)
    assemble_sequences(packed_df, PACKING_PLAN.capacity).write.parquet(args.output)


if __name__ == "__main__":
    main()
