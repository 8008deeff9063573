"""Sample a corpus to match target proportions in multiple dimensions, such as source and language.

Spark sums the tokens in each cell (combination of classes). Iterative proportional fitting (raking)
then finds a factor for each class: it rescales one dimension at a time so that the expected token
counts match that dimension's targets, until all dimensions converge. A document's sampling
probability is the product of its class factors, capped at 1. Texts are shuffled only when there are
too many cells to broadcast, in which case hot cells are split across tasks.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    sha2,
    shiftrightunsigned,
    str_to_map,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillsight.llm.frames import materialize_for_join, unique_column_name
from tillsight.llm.topics import length_and_topic
from tillsight.operators.joins import lookup
from tillsight.operators.literals import literal_table
from tillsight.storage.scratch import ScratchTable, materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 2000
TOLERANCE = 1e-7
# These limits only affect the execution strategy: the maximum cells to rake on the driver instead
# of in Spark, and the maximum probabilities to inline in the query plan instead of joining.
CELLS_IN_MEMORY = 100_000
MAX_INLINE_CELLS = 1000

MISSED_TARGET_MESSAGE = "The targets cannot all be met; one is missed by %.0f tokens"


@dataclass(frozen=True)
class TemperatureWeighting:
    """Weight each value by its token count raised to ``exponent``: 1 is proportional, 0 is uniform.

    Every value, including null, gets its own target and factor, regardless of cardinality.
    """

    exponent: float


@dataclass(frozen=True)
class MixingConfig:
    """Per-column value weights (``targets``) and the fraction of tokens to sample (``keep_share``).

    The weight for ``None`` is shared by nulls and all unlisted values, and defaults to 0. A class
    too small to meet its target is sampled in full, and the shortfall is redistributed to the other
    classes. If dimensions conflict, the first takes priority and a warning is logged.
    """

    targets: Mapping[str, Mapping[str | None, float] | TemperatureWeighting]
    keep_share: float
    seed: int = 0

    def __post_init__(self) -> None:
        fixed_targets = [
            target
            for target in self.targets.values()
            if not isinstance(target, TemperatureWeighting)
        ]
        if not self.targets or any(
            weight < 0 for target in fixed_targets for weight in target.values()
        ):
            raise ValueError(
                "A recipe needs targets, and none of their weights may be negative"
            )
        if not 0 < self.keep_share <= 1:
            raise ValueError("The share to keep must be above 0 and at most 1")


def mixing_decisions(rows: DataFrame, config: MixingConfig, tokens: str) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag to each row.

    The random draw is a hash of ``doc_id`` and the seed, so it is deterministic across runs and
    retries, and identical for rows with the same id, including null. Null ``tokens`` count as 0.
    Empty input produces empty output.
    """
    prob_col = unique_column_name(rows, "chance")
    weighted_df = _with_probability(rows, config, tokens, prob_col)
    weighted_df = weighted_df.withColumn("probability", col(prob_col)).drop(prob_col)
    return weighted_df.withColumn(
        "selected", _uniform_hash(config.seed) < col("probability")
    )


def mix_documents(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Sample as in ``mixing_decisions`` and return the selected documents with the input schema.

    Word counts approximate token counts. A target named ``topic`` uses the text's inferred topic.
    """
    profile_col = unique_column_name(docs, "profile")
    prob_col = unique_column_name(docs, "chance")
    profiled_df = docs.withColumn(profile_col, length_and_topic(docs.sparkSession))
    columns = {
        name: f"{profile_col}.topic" if name == "topic" else name
        for name in config.targets
    }
    targets = {columns[name]: target for name, target in config.targets.items()}
    resolved_config = MixingConfig(targets, config.keep_share)
    weighted_df = _with_probability(
        profiled_df, resolved_config, f"{profile_col}.n_words", prob_col
    )
    return weighted_df.filter(_uniform_hash(config.seed) < col(prob_col)).drop(
        profile_col, prob_col
    )


def rake(
    classes: np.ndarray, tokens: np.ndarray, targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Run iterative proportional fitting and return each class's log factor, by dimension.

    ``classes`` has one row per dimension and one column per cell. Working in log space prevents
    overflow when conflicting targets make the factors diverge. In the first dimension, shortfalls
    are assigned only to uncapped cells, so a small class that is sampled in full converges quickly.
    """
    log_factors = [np.zeros(len(target)) for target in targets]

    def compute_marginals(dimension: int, probs: np.ndarray) -> np.ndarray:
        return np.bincount(classes[dimension], tokens * probs, len(targets[dimension]))

    probs = _compute_probabilities(log_factors, classes)
    for _ in range(MAX_ITERATIONS):
        for dimension, target in reversed(list(enumerate(targets))):
            fitted = compute_marginals(dimension, probs)
            capped = (
                compute_marginals(0, probs == 1) * (fitted < target)
                if dimension == 0
                else 0
            )
            remaining_target = target - capped
            uncapped = fitted - capped
            scale = np.divide(
                remaining_target, uncapped, out=np.ones(len(target)), where=uncapped > 0
            )
            log_factors[dimension] += np.log(
                scale, out=np.full(len(scale), -np.inf), where=scale > 0
            )
            probs = _compute_probabilities(log_factors, classes)
        max_error = max(
            np.abs(compute_marginals(d, probs) - target).max()
            for d, target in enumerate(targets)
        )
        if max_error <= TOLERANCE * tokens.sum():
            return log_factors
    log.warning(MISSED_TARGET_MESSAGE, max_error)
    return log_factors


def _compute_probabilities(
    log_factors: Sequence[np.ndarray], classes: np.ndarray
) -> np.ndarray:
    return np.exp(np.minimum(sum(map(np.take, log_factors, classes)), 0))


def _with_probability(
    rows: DataFrame, config: MixingConfig, tokens: str, name: str
) -> DataFrame:
    cell = array(
        *(_class_of(column, target) for column, target in config.targets.items())
    )
    cells_df = rows.groupBy(cell.alias("cell")).agg(
        F.sum(greatest(tokens, lit(0))).cast("double").alias("tokens")
    )
    with ScratchTable(
        cells_df.withColumn("key", _key(col("cell"))), size=count("*")
    ) as cells_table:
        if cells_table.metrics["size"] > CELLS_IN_MEMORY:
            probs_df = _rake_distributed(cells_table.rows, config)
        else:
            cell_probs = _rake_in_memory(cells_table.rows, config)
            if len(cell_probs) <= MAX_INLINE_CELLS:
                serialized_map = lit(
                    ",".join(f"{key}:{prob}" for key, prob in cell_probs)
                )
                return rows.withColumn(
                    name, str_to_map(serialized_map)[_key(cell)].cast("double")
                )
            probs_df = literal_table(
                rows.sparkSession, cell_probs, "key string, chance double"
            )
    keyed_df = rows.select(struct("*").alias("row"), _key(cell).alias("key"))
    return lookup(keyed_df, materialize_for_join(probs_df), "key").select(
        "row.*", col("chance").alias(name)
    )


def _class_of(
    column: str, target: Mapping[str | None, float] | TemperatureWeighting
) -> Column:
    """Cast the column to string, mapping values not listed in a fixed-weight target to null."""
    value = col(column).cast("string")
    if isinstance(target, TemperatureWeighting):
        return value
    return when(value.isin([str(name) for name in target if name is not None]), value)


def _key(cell: Column) -> Column:
    """Build a fixed-width join key for a combination of classes, which may include nulls."""
    return sha2(to_json(cell), 256)


def _named_weights(target: Mapping[str | None, float]) -> dict[str | None, float]:
    weights = {
        None if name is None else str(name): float(weight)
        for name, weight in target.items()
    }
    return {None: 0.0, **weights}


def _rake_in_memory(
    cells_df: DataFrame, config: MixingConfig
) -> list[tuple[str, float]]:
    """Rake on the driver and return each cell's key and sampling probability."""
    if not (cell_rows := sorted(cells_df.select("key", "cell", "tokens").collect())):
        return []
    keys, combinations, token_counts = zip(*cell_rows)
    tokens = np.array(token_counts)
    classes = []
    targets = []
    for values, target in zip(zip(*combinations), config.targets.values()):
        value_to_index = {
            value: index for index, value in enumerate(dict.fromkeys(values))
        }
        classes.append([value_to_index[value] for value in values])
        available = np.bincount(classes[-1], tokens)
        if isinstance(target, TemperatureWeighting):
            weights = np.power(
                available,
                target.exponent,
                out=np.zeros(len(available)),
                where=available > 0,
            )
        else:
            weights = np.array([*map(_named_weights(target).get, value_to_index)])
        targets.append(
            _allocate_budget(config.keep_share * tokens.sum(), weights, available)
        )
    classes = np.array(classes)
    return list(
        zip(
            keys,
            _compute_probabilities(rake(classes, tokens, targets), classes).tolist(),
        )
    )


def _rake_distributed(cells_df: DataFrame, config: MixingConfig) -> DataFrame:
    """Return each cell's ``key`` and ``chance``, fitted as in ``rake`` without collecting cells."""
    total_tokens = cells_df.agg(F.sum("tokens")).first()[0]
    dimensions = range(len(config.targets))
    initial_df = cells_df.select("*", lit(0.0).alias("logarithm"))
    for d, target in enumerate(config.targets.values()):
        # Wrap the class in a struct to make the join key null-safe.
        class_key = struct(col("cell")[d].alias("value")).alias(f"class_{d}")
        class_totals_df = cells_df.groupBy(class_key).agg(F.sum("tokens").alias("held"))
        targets_df = _target_table(
            class_totals_df, f"class_{d}", target, config.keep_share * total_tokens
        )
        initial_df = lookup(initial_df.select("*", class_key), targets_df, f"class_{d}")
        initial_df = initial_df.withColumnRenamed("target", f"target_{d}")
    prob = exp(least("logarithm", lit(0.0)))

    def compute_marginals(rows: DataFrame, d: int) -> DataFrame:
        return rows.groupBy(f"class_{d}").agg(
            F.max(f"target_{d}").alias("target"),
            F.sum(col("tokens") * prob).alias("fitted"),
            F.sum(when(prob == 1, col("tokens")).otherwise(0.0)).alias("capped"),
        )

    def rescale_dimension(rows: DataFrame, d: int) -> DataFrame:
        target, fitted = col("target"), col("fitted")
        capped = when(fitted < target, col("capped")).otherwise(0.0) if d == 0 else 0.0
        scale = when(fitted > capped, (target - capped) / (fitted - capped)).otherwise(
            1.0
        )
        log_scale = coalesce(F.log(scale), lit(-np.inf)).alias("shift")
        joined_df = lookup(
            rows,
            compute_marginals(rows, d).select(f"class_{d}", log_scale),
            f"class_{d}",
        )
        return joined_df.withColumn("logarithm", col("logarithm") + col("shift")).drop(
            "shift"
        )

    current = ScratchTable(initial_df.drop("cell"))
    for _ in range(MAX_ITERATIONS):
        for d in reversed(dimensions):
            with current as previous:
                current = ScratchTable(rescale_dimension(previous.rows, d))
        marginals_df = reduce(
            DataFrame.union, (compute_marginals(current.rows, d) for d in dimensions)
        )
        max_error = marginals_df.agg(
            F.max(F.abs(col("fitted") - col("target")))
        ).first()[0]
        if max_error <= TOLERANCE * total_tokens:
            break
    else:
        log.warning(MISSED_TARGET_MESSAGE, max_error)
    return current.rows.select("key", prob.alias("chance"))


def _target_table(
    class_totals_df: DataFrame,
    key: str,
    target: Mapping[str | None, float] | TemperatureWeighting,
    budget: float,
) -> DataFrame:
    """Compute each class's ``target`` from its ``held`` token count, as in ``_allocate_budget``."""
    available, weight = col("held"), col("weight")
    if isinstance(target, TemperatureWeighting):
        weighted_df = class_totals_df.withColumn(
            "weight", when(available > 0, available**target.exponent)
        )
    else:
        weight_rows = [
            ({"value": name}, class_weight)
            for name, class_weight in _named_weights(target).items()
        ]
        ddl = f"{key} struct<value:string>, weight double"
        weighted_df = lookup(
            class_totals_df,
            literal_table(class_totals_df.sparkSession, weight_rows, ddl),
            key,
        )
    weighted_df = materialize(weighted_df.fillna(0.0, "weight"))
    tokens_per_weight = 0.0
    while True:
        is_capped = available < tokens_per_weight * weight
        totals_df = weighted_df.agg(
            F.sum(when(is_capped, available).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        )
        capped_tokens, active_weight = totals_df.first()
        if (
            not active_weight
            or (next_tokens_per_weight := (budget - capped_tokens) / active_weight)
            <= tokens_per_weight
        ):
            return weighted_df.select(
                key, least(available, tokens_per_weight * weight).alias("target")
            )
        tokens_per_weight = next_tokens_per_weight


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate a budget in proportion to weights, capping each class at its available tokens."""
    allocations = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        proposed = (
            (budget - allocations[~is_active].sum())
            * weights
            / weights[is_active].sum()
        )
        allocations[is_active] = np.minimum(proposed, available)[is_active]
        if (proposed <= available)[is_active].all():
            break
        is_active &= proposed <= available
    return allocations


def _uniform_hash(seed: int) -> Column:
    """Hash the document id and seed to a deterministic uniform value in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("long")), 11)
        / 2.0**53
    )
