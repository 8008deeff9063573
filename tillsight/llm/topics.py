"""Word counts and keyword-based topic labels for corpora that lack this metadata."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tillsight.llm.tasks import apply_text_udf
from tillsight.llm.words import TokenizedTexts

GENERAL_TOPIC = "general"
# Lowercase keywords that identify each topic.
TOPIC_KEYWORDS = {
    "legal": (
        "copyright",
        "license",
        "licensed",
        "licence",
        "rights",
        "warranty",
        "liability",
    ),
    "technical": (
        "api",
        "token",
        "password",
        "server",
        "function",
        "error",
        "config",
        "ip",
    ),
    "contact": (
        "contact",
        "email",
        "mail",
        "phone",
        "call",
        "address",
        "www",
        "com",
        "org",
    ),
}


def length_and_topic(
    spark: SparkSession, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return a struct column of ``n_words`` and the ``topic`` with the most keyword matches.

    Ties go to the topic listed first. Null texts and texts with no matches default to ``general``.
    """
    return apply_text_udf(
        spark,
        partial(_compute_length_and_topic, keywords),
        "struct<n_words:long,topic:string>",
    )


def _compute_length_and_topic(
    keywords: Mapping[str, Sequence[str]], texts: pa.Array
) -> pa.Array:
    words = TokenizedTexts.plain(texts)
    match_counts = [np.zeros(len(texts), np.int64)]
    for terms in keywords.values():
        is_keyword = pc.is_in(words.distinct, pa.array(terms, words.distinct.type))
        match_counts.append(words.totals(is_keyword.to_numpy(zero_copy_only=False)))
    topics = pa.array([GENERAL_TOPIC, *keywords]).take(np.argmax(match_counts, axis=0))
    return pa.StructArray.from_arrays([words.lengths, topics], ["n_words", "topic"])
