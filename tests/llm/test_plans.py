"""Scalability tests: corpus transforms avoid shuffling text and avoid skew from duplicates."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.plans import assert_scalable_plan, configured, physical_plan, shuffle_sizes
from tillsight.llm import queries
from tillsight.llm.chat import format_conversations
from tillsight.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tillsight.llm.mixing import mix_documents
from tillsight.llm.secret_scan import find_secrets
from tillsight.llm.sharding import assign_shards
from tillsight.llm.token_counts import count_tokens
from tillsight.storage.scratch import materialize

JVM_ONLY_TRANSFORMS = {
    "shards": lambda docs: assign_shards(docs, 8),
    "groups": exact_duplicate_groups,
    "survivors": drop_exact_duplicates,
    "chats": format_conversations,
}
SHUFFLE_FREE_TRANSFORMS = {
    "tokens": lambda docs: count_tokens(docs, {"a": -1.0}),
    "secrets": find_secrets,
    "mix": lambda docs: mix_documents(docs, queries.BALANCED_MIX),
}


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """A skewed corpus where a third of the rows share the same text, source and conversation."""
    ids_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS n"
    )
    return materialize(
        ids_df.selectExpr(
            *(
                "id AS doc_id",
                "sha(string(n)) AS text",
                "'en' AS lang",
                "string(n % 9) AS source",
            ),
            *("n AS conv_id", "id AS turn", "'user' AS role"),
        )
    )


@pytest.mark.parametrize("name", JVM_ONLY_TRANSFORMS)
def test_avoids_hot_key_skew_without_python_udfs(spark, skewed, name):
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        result = JVM_ONLY_TRANSFORMS[name](skewed)
        largest_shuffle = max(shuffle_sizes(result), key=sum)
    assert max(largest_shuffle) < 2 * sum(largest_shuffle) / 32
    assert_scalable_plan(result)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


@pytest.mark.parametrize("name", SHUFFLE_FREE_TRANSFORMS)
def test_evaluates_arrow_udf_once_without_shuffle(skewed, name):
    plan = physical_plan(SHUFFLE_FREE_TRANSFORMS[name](skewed))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
