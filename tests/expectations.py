"""Result checks for each named query, valid for any data directory.

Most queries are compared with their reference SQL. The rest are checked here against a brute-force
Python implementation, a documented error bound, or an accuracy threshold on held-out payments.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pytest import approx

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    fetch_rows,
)
from tests.csv_by_hand import parse_value, split_line
from tillsight.definitions import sql_definition
from tillsight.plans.queries import NARROW_AMOUNT_RULES
from tillsight.quality.rules import BUSINESS_KEY
from tillsight.sources.datasets import MERCHANTS, TRANSACTIONS

CUTOFF = datetime(2023, 10, 1)
REFERENCE_CHECKS: dict[str, Callable[[DataFrame, str], None]] = {}


def assert_query_result(name: str, result: DataFrame, data_dir: str) -> None:
    if name in REFERENCE_CHECKS:
        REFERENCE_CHECKS[name](result, data_dir)
    else:
        assert_matches_sql(result, data_dir, sql_definition(name))


def by_hand(function):
    REFERENCE_CHECKS[function.__name__] = function
    return function


def records(data_dir: str, sql: str) -> list[SimpleNamespace]:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        return [
            SimpleNamespace(**dict(zip(columns, row))) for row in relation.fetchall()
        ]


def load_clean_sales(data_dir: str) -> list[SimpleNamespace]:
    return records(data_dir, sql_definition("clean_sales"))


def get_business_key(row) -> tuple:
    return tuple(getattr(row, name) for name in BUSINESS_KEY)


def group_rows(rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, name) for name in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def month_of(sale) -> date:
    return sale.purchase_date.date().replace(day=1)


@by_hand
def batch_restart_after_stop(result, data_dir):
    assert_matches_sql(
        result, data_dir, sql_definition("batch_control_totals", NARROW_AMOUNT_RULES)
    )


@by_hand
def sales_report_document(result, data_dir):
    text = "\n".join(row.line for row in sorted(result.collect()))
    tables = group_rows(
        records(data_dir, sql_definition("report_markdown_tables")), "output_name"
    )
    for lines in [
        *tables.values(),
        records(data_dir, sql_definition("quality_summary_table")),
    ]:
        assert (
            "\n".join(row.line for row in sorted(lines, key=lambda row: row.line_no))
            in text
        )
    heading_offsets = [text.index(f"\n## Question {number}:") for number in range(1, 6)]
    assert heading_offsets == sorted(heading_offsets)
    assert "13.55%" in text and "84.5% more revenue" in text


@by_hand
def csv_damage_report(result, data_dir):
    validations = records(data_dir, sql_definition("input_file_validation"))
    valid_files = {
        (file.dataset, file.file_name) for file in validations if file.status == "ok"
    }
    error_counts = Counter()
    archives = {"transaction_csv_lines": TRANSACTIONS, "merchant_csv_lines": MERCHANTS}
    for table, dataset in archives.items():
        for file_name, line_no, text in fetch_rows(data_dir, f"SELECT * FROM {table}"):
            file = (dataset.name, file_name)
            if file not in valid_files or line_no == 1 or not text:
                continue
            fields = split_line(text)
            error_counts[*file, "broken_quotes"] += not fields
            error_counts[*file, "too_few_fields"] += (
                0 < len(fields) < len(dataset.columns)
            )
            error_counts[*file, "too_many_fields"] += len(fields) > len(dataset.columns)
            for field, (name, dtype) in zip(fields, dataset.types.items()):
                if field and parse_value(field, dtype) is None:
                    error_counts[*file, f"unreadable_{name}"] += 1
    assert_rows_equal(
        result, [(*key, count) for key, count in error_counts.items() if count]
    )


@by_hand
def stream_clean_sales(result, data_dir):
    deterministic_df = result.select(*BUSINESS_KEY, "merchant")
    assert_matches_sql(deterministic_df, data_dir, sql_definition("feed_sales"))
    feed = {
        row.feed_id: row for row in records(data_dir, "SELECT * FROM transaction_feed")
    }
    for row in result.collect():
        source = feed[row.feed_id]
        category = "Unknown category" if source.category is None else source.category
        assert (get_business_key(row), row.category) == (
            get_business_key(source),
            category,
        )
        assert source.authorized_flag == "Y"
        assert row.state_id == source.state_id is not None


@by_hand
def iterative_amount_bounds(result, data_dir):
    expected = []
    for category, sales in group_rows(load_clean_sales(data_dir), "category").items():
        logs = np.log([sale.purchase_amount for sale in sales])
        while not (
            inlier_mask := abs(logs - logs.mean()) <= 3 * logs.std() + 1e-9
        ).all():
            logs = logs[inlier_mask]
        bounds = [math.exp(logs.mean() + sign * 3 * logs.std()) for sign in (-1, 1)]
        expected.append((category, len(logs), len(sales) - len(logs), *bounds))
    assert_rows_equal(result, expected)


@by_hand
def frequent_subsector_sets(result, data_dir):
    baskets_by_item = defaultdict(set)
    for sale in load_clean_sales(data_dir):
        if sale.customer_id is not None and sale.subsector_id is not None:
            baskets_by_item[sale.subsector_id].add((sale.customer_id, month_of(sale)))
    all_baskets = set().union(*baskets_by_item.values())
    expected, stack = [], [((), all_baskets)]
    while stack:
        items, baskets = stack.pop()
        for item in (item for item in baskets_by_item if not items or item > items[-1]):
            candidate = (*items, item)
            matches = baskets & baskets_by_item[item]
            if len(matches) >= 10 and len(matches) * 200 >= len(all_baskets):
                stack.append((candidate, matches))
                label = ",".join(map(str, candidate))
                expected.append(
                    (
                        label,
                        len(candidate),
                        len(matches),
                        len(matches) / len(all_baskets),
                    )
                )
    assert_rows_equal(result, expected)


@by_hand
def merchant_identity_clusters(result, data_dir):
    merchants = records(
        data_dir, "SELECT * FROM merchants WHERE merchant_id IS NOT NULL"
    )
    clusters = {row.merchant_id: {row.merchant_id} for row in merchants}
    for a, b in combinations(merchants, 2):
        names = [(row.merchant_name or "").strip(" ").lower() for row in (a, b)]
        group_ids = [row.merchant_group_id or "" for row in (a, b)]
        if names[0] == names[1] != "" or group_ids[0] == group_ids[1] != "":
            merged = clusters[a.merchant_id] | clusters[b.merchant_id]
            clusters.update(dict.fromkeys(merged, merged))
    assert_rows_equal(
        result, [(merchant, min(ids), len(ids)) for merchant, ids in clusters.items()]
    )


def solve_pagerank(nodes: list, weights: Counter) -> dict:
    """Compute exact PageRank scores by solving a dense linear system."""
    size = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((size, size))
    for (source, target), weight in weights.items():
        adjacency[index[target], index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(coefficients, np.full(size, 0.15) / size)))


@by_hand
def merchant_flow_rank(result, data_dir):
    sales = load_clean_sales(data_dir)
    transitions = Counter()
    for customer, customer_sales in group_rows(sales, "customer_id").items():
        path = [
            merchant
            for _, merchant in sorted(
                (sale.purchase_date, sale.merchant_id) for sale in customer_sales
            )
        ]
        transitions.update(
            (a, b) for a, b in pairwise(path) if a != b and customer is not None
        )
    scores = solve_pagerank(sorted({sale.merchant_id for sale in sales}), transitions)
    inbound_counts = Counter(target for _, target in transitions.elements())
    rows = result.collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(merchant, inbound_counts[merchant]) for merchant in scores],
    )
    assert {row.merchant_id: row.score for row in rows} == approx(scores, rel=1e-3)


def _assert_close_counts(estimates: dict, customers: dict) -> None:
    assert estimates.keys() == customers.keys()
    exact_counts = {key: len(ids - {None}) for key, ids in customers.items()}
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= 0.01 * len(
        errors
    )
    assert all(error == 0 for error, exact in errors if exact <= 1)


@by_hand
def approx_distinct_customers(result, data_dir):
    customers = defaultdict(set)
    for sale in load_clean_sales(data_dir):
        for month in (month_of(sale), None):
            customers[sale.city_id, month].add(sale.customer_id)
    _assert_close_counts(
        {row[:2]: row.customer_estimate for row in result.collect()}, customers
    )


@by_hand
def approx_rolling_active_customers(result, data_dir):
    daily_customers = defaultdict(list)
    for sale in load_clean_sales(data_dir):
        daily_customers[sale.state_id, sale.purchase_date.date()].append(
            sale.customer_id
        )
    active_customers = {
        (state, day): {
            customer
            for lag in range(28)
            for customer in daily_customers.get((state, day - timedelta(lag)), [])
        }
        for state, day in daily_customers
    }
    rows = result.collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(sales)) for key, sales in daily_customers.items()],
    )
    _assert_close_counts(
        {row[:2]: row.active_estimate for row in rows}, active_customers
    )


@by_hand
def approx_ticket_quantiles(result, data_dir):
    groups = group_rows(load_clean_sales(data_dir), "state_id", "category")
    rows = result.collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, len(sales)) for key, sales in groups.items()]
    )
    for row in rows:
        amounts = sorted(sale.purchase_amount for sale in groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            rank_error = min(abs(rank - quantile * len(amounts)) for rank in ranks)
            assert rank_error <= len(amounts) / 1000 + 1


@by_hand
def approx_popular_merchants(result, data_dir):
    sales = load_clean_sales(data_dir)
    city_counts = Counter(sale.city_id for sale in sales)
    merchant_counts = Counter((sale.city_id, sale.merchant_id) for sale in sales)
    actual = {row[:2]: row for row in result.collect()}
    assert {
        key
        for key, count in merchant_counts.items()
        if count * 100 >= city_counts[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row.city_sales == city_counts[row.city_id]
        assert (
            abs(row.sales_estimate - merchant_counts[key])
            <= row.city_sales / 200
            <= merchant_counts[key]
        )


@by_hand
def denial_risk_model(result, data_dir):
    attempts = records(data_dir, sql_definition("payment_attempts"))
    rows = result.collect()
    holdout = [
        (*get_business_key(row), row.is_denied)
        for row in attempts
        if row.purchase_date >= CUTOFF
    ]
    assert_rows_equal([row[:-1] for row in rows], holdout)
    assert all(0 < row.probability < 1 for row in rows)
    if len(rows) >= 2000:
        is_denied = np.array([row.is_denied for row in rows])
        base_rate = np.mean(
            [row.is_denied for row in attempts if row.purchase_date < CUTOFF]
        )

        def log_loss(probability) -> float:
            return -np.log(np.where(is_denied, probability, 1 - probability)).mean()

        assert log_loss(np.array([row.probability for row in rows])) <= 0.98 * log_loss(
            base_rate
        )


@by_hand
def missing_category_model(result, data_dir):
    train_sales, inference_sales = [], []
    raw_sales_sql = (
        f"SELECT * FROM historical_transactions {sql_definition('only_sales')}"
    )
    for sale in records(data_dir, raw_sales_sql):
        (
            train_sales
            if sale.purchase_date < CUTOFF and sale.category is not None
            else inference_sales
        ).append(sale)
    rows = result.collect()
    assert_rows_equal(
        [row[:-1] for row in rows],
        [(*get_business_key(sale), sale.category) for sale in inference_sales],
    )
    valid_categories = {sale.category for sale in train_sales} or {"Unknown category"}
    assert {row.predicted_category for row in rows} <= valid_categories
    labelled = [sale for sale in inference_sales if sale.category is not None]
    if len(labelled) >= 2000:
        majority_class = {
            category_id: Counter(sale.category for sale in sales).most_common(1)[0][0]
            for category_id, sales in group_rows(
                train_sales, "merchant_category_id"
            ).items()
        }
        baseline_correct = sum(
            majority_class.get(sale.merchant_category_id) == sale.category
            for sale in labelled
        )
        model_correct = sum(
            row.predicted_category == row.actual_category for row in rows
        )
        assert model_correct >= baseline_correct - 0.01 * len(labelled)


@by_hand
def merchant_segments(result, data_dir):
    rows, expected = result.collect(), []
    for merchant, sales in group_rows(
        load_clean_sales(data_dir), "merchant_id"
    ).items():
        features = [
            (
                sale.purchase_amount,
                (sale.installments or 0) > 1,
                sale.purchase_date.hour >= 18,
            )
            for sale in sales
        ]
        expected.append((merchant, len(sales), *np.mean(features, axis=0).tolist()))
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert {row.segment for row in rows} <= set(range(6))
    if len(rows) >= 500:
        points = np.array(
            [(math.log(row[1]), math.log(row[2]), row[3], row[4]) for row in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row.segment for row in rows])
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(6)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            distances[np.arange(len(rows)), segments].sum() <= 0.45 * (points**2).sum()
        )
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95


@by_hand
def city_sales_forecast(result, data_dir):
    start = date(2023, 12, 4)
    daily_sales = Counter(
        (sale.city_id, sale.purchase_date.date()) for sale in load_clean_sales(data_dir)
    )
    expected = []
    for city in {city for city, day in daily_sales if day < start}:
        baseline = (
            sum(daily_sales[city, start - timedelta(lag)] for lag in range(1, 29)) / 28
        )
        days = [start + timedelta(offset) for offset in range(28)]
        expected += [(city, day, daily_sales[city, day], baseline) for day in days]
    rows = result.collect()
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)
    if sum(row.actual_sales for row in rows) >= 1000:
        model_sse = sum((row.forecast - row.actual_sales) ** 2 for row in rows)
        assert model_sse <= 0.95 * sum(
            (row.baseline - row.actual_sales) ** 2 for row in rows
        )


@by_hand
def merchant_recommendations(result, data_dir):
    seen_by_customer = defaultdict(set)
    holdout = set()
    for sale in load_clean_sales(data_dir):
        if sale.purchase_date >= CUTOFF:
            holdout.add((sale.customer_id, sale.merchant_id))
        elif sale.customer_id is not None:
            seen_by_customer[sale.customer_id].add(sale.merchant_id)
    customer_counts = Counter(
        merchant for seen in seen_by_customer.values() for merchant in seen
    )
    popular = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )
    recommendations = group_rows(result.collect(), "customer_id")
    assert recommendations.keys() <= seen_by_customer.keys()
    model_hits = baseline_hits = 0
    for customer, seen in seen_by_customer.items():
        unseen = [merchant for merchant in popular if merchant not in seen]
        recommended = {row.merchant_id for row in recommendations[customer]}
        assert recommended <= set(unseen) and len(recommended) == len(unseen[:10])
        assert sorted(row.position for row in recommendations[customer]) == list(
            range(1, len(recommended) + 1)
        )
        model_hits += sum((customer, merchant) in holdout for merchant in recommended)
        baseline_hits += sum(
            (customer, merchant) in holdout for merchant in unseen[:10]
        )
    assert model_hits > baseline_hits or baseline_hits < 20


@by_hand
def installment_volume_uplift(result, data_dir):
    sales_sql = f"SELECT merchant_id FROM store_card_transactions {sql_definition('only_sales')}"
    enrolled_sql = (
        "SELECT merchant_id FROM installment_terms WHERE accepts_from IS NOT NULL"
    )
    active_ids = set(fetch_rows(data_dir, sales_sql))
    enrolled_ids = set(fetch_rows(data_dir, enrolled_sql))
    rows_by_level = group_rows(result.collect(), "level")
    assert len(rows_by_level["total"]) == bool(active_ids)
    for rows in (rows_by_level["total"], rows_by_level["subsector"]):
        assert sum(row.signed_up_merchants for row in rows) == len(
            active_ids & enrolled_ids
        )
        assert sum(row.cash_only_merchants for row in rows) == len(
            active_ids - enrolled_ids
        )
        for row in rows:
            assert (
                row.uplift_low is None
                or row.uplift_low <= row.uplift <= row.uplift_high
            )
