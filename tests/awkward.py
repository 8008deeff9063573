"""Synthetic edge-case data, including deliberately malformed records.

Columns have low cardinality, so ties and duplicate keys are common. Keys are skewed: one card and
one merchant each account for a third of the rows. Timestamps fall on hour, month and valid-range
boundaries, and in the daylight saving time gap.
"""

import csv
import io
import math
from datetime import timedelta
from random import Random

from tests.builders import make_archive_rows, parse_timestamp, merchant, values
from tillsight.sources.datasets import MERCHANTS, TRANSACTIONS, Dataset

MERCHANT_NAMES = ["Ana", "ana", " Ana ", "", None, "m3"]
MERCHANT_NAMES += ["A, B", 'The "Q"', "a|b", "x\ny", "#1", "Ｚ", "🛒", "a\\"]
CATEGORIES = [
    "books",
    "books",
    "Books",
    "fuel",
    "fuel ",
    "",
    None,
    "Unknown category",
    "Ｚ",
    "🛒",
]
AMOUNTS = [0.1, 0.2, 0.3, 5.0, 10.0, 10.0, 10.0, 10.01, 20.0, 0.0001, 5000.0, 5000.01]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -5.0,
    math.nan,
    math.inf,
    1_000_000.0,
    1_000_000.01,
    None,
]
TIMESTAMPS = [
    "2022-11-30 23:55",
    "2022-12-31 23:00",
    "2023-03-12 01:55",
    "2023-09-30 23:55",
    "2023-11-05 00:55",
    "2023-12-03 23:55",
    "2023-12-31 23:00",
]
EDGE_CASE_TIMESTAMPS = [
    "1999-12-31 23:59:59.999999",
    "2000-01-01",
    "2029-12-31 23:59:59.5",
    "2030-01-01",
    None,
]
OFFSET_SECONDS = [
    0,
    0,
    0.5,
    299,
    300,
    300.000001,
    600,
    3600,
    3600.000001,
    3900,
    7200,
    7500.5,
]
MERCHANT_IDS = [f"m{i}" for i in range(30)] + [""]

# Boundary values for each type, and strings that resemble sentinels, paths or format templates.
EXTREME_VALUES = {
    "purchase_date": [
        parse_timestamp("0001-03-01"),
        parse_timestamp("1582-10-10"),
        parse_timestamp("9999-10-01"),
        parse_timestamp("2000-01-01 00:02"),
    ],
    "purchase_amount": [1e-300, 1e308, -math.inf, 0.004, 999_999.99],
    "city_id": [-(2**31), 2**31 - 1],
    "installments": [-(2**31), 2**31 - 1],
    "subsector_id": [-(2**31), -5],
    "merchant_id": ["market", "null", "m\x00", " m1", "a/b=c%"],
    "category": ["null", "%s{x}", "a\nb"],
}


def _random_payment(rng: Random) -> dict:
    def sample_value(common_values, edge_cases=(None,)):
        return rng.choice(edge_cases if rng.random() < 0.04 else common_values)

    timestamp_str = sample_value(TIMESTAMPS, EDGE_CASE_TIMESTAMPS)
    timestamp = timestamp_str and parse_timestamp(timestamp_str)
    if timestamp_str in TIMESTAMPS:
        days = rng.randrange(40) if rng.random() < 0.3 else 0
        timestamp += timedelta(days=-days, seconds=rng.choice(OFFSET_SECONDS))
    return {
        "customer_id": sample_value(["hot"] * 7 + [f"c{i}" for i in range(13)] + [""]),
        "month_lag": sample_value([0, -1]),
        "purchase_date": timestamp,
        "authorized_flag": sample_value("YYN", ["y", "Y ", "", None]),
        "category": sample_value(CATEGORIES),
        "installments": sample_value([0, 1, 1, 2, 12], [-1, 999, None]),
        "merchant_category_id": sample_value([-1, 7, 8]),
        "subsector_id": sample_value([1, 2, 3, 10]),
        "merchant_id": sample_value(["m0"] * 15 + MERCHANT_IDS),
        "purchase_amount": sample_value(AMOUNTS, EDGE_CASE_AMOUNTS),
        "city_id": sample_value([-1, 1, 1, 2]),
        "state_id": sample_value([-1, 1, 2]),
    }


def _random_local_payment(rng: Random) -> dict:
    """Generate a payment at a merchant in the card's home city, giving models a learnable signal."""
    card = rng.randrange(60)
    city_id = 10 + card % 6
    merchant_id = f"t{city_id}-{rng.randrange(15)}"
    return _random_payment(rng) | {
        "customer_id": f"l{card}",
        "merchant_id": merchant_id,
        "city_id": city_id,
    }


def _extreme_payments(rng: Random) -> list[dict]:
    overrides = [
        {name: value} for name, extremes in EXTREME_VALUES.items() for value in extremes
    ]
    return [_random_payment(rng) | override for override in overrides * 3]


def _with_duplicates(rng: Random, originals: list[dict], count: int) -> list[dict]:
    """Return ``count`` duplicates of sampled payments, some with modified non-key columns."""
    mutable_columns = [
        "authorized_flag",
        "category",
        "state_id",
        "month_lag",
        "subsector_id",
    ]
    duplicates = []
    for original in rng.choices(originals, k=count):
        new_values = _random_payment(rng)
        changed_columns = rng.sample(mutable_columns, rng.randrange(3))
        duplicates.append(
            original | {name: new_values[name] for name in changed_columns}
        )
    return duplicates


def _random_merchant(rng: Random) -> dict:
    return merchant(
        rng.choice([*MERCHANT_IDS[4:], "m0", "idle", None]),
        rng.choice(MERCHANT_NAMES + [f"Shop {i}" for i in range(40)]),
        merchant_group_id=rng.choice([None, ""] * 30 + [f"g{i}" for i in range(20)]),
        subsector_id=rng.choice([1, 2, None]),
        numerical_1=rng.choice([-1.5, 1e-7, math.inf, math.nan, None]),
        city_id=rng.choice([-1, 1, 2, None]),
    )


def _random_merchant_terms(rng: Random, terms_id: int) -> dict:
    timestamp_str = rng.choice(TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
    merchant_id = rng.choice([*MERCHANT_IDS, "idle", None])
    return {
        "terms_id": terms_id,
        "merchant_id": merchant_id,
        "accepts_from": timestamp_str and parse_timestamp(timestamp_str),
    }


def _build_csv_archive_rows(dataset: Dataset, rows: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        values(dataset, row) for row in rows
    )
    lines = buffer.getvalue().splitlines()
    header = dataset.csv_header
    malformed = [
        "",
        " ",
        '"open,1',
        'a"b,1',
        lines[0] + ",spare",
        lines[1] + ',"',
        "short,+7",
    ]
    return [
        *make_archive_rows("good.csv", [header, *lines]),
        *make_archive_rows("damaged.csv", [header, *malformed, header]),
        *make_archive_rows("bare.csv", [header]),
        *make_archive_rows("other.txt", [header, *lines[:3]]),
        *make_archive_rows("shouting.CSV", [header, *lines[:3]]),
        *make_archive_rows(
            "reversed.csv", [",".join(reversed(dataset.columns)), *lines[:3]]
        ),
        *make_archive_rows("spaced.csv", [header.replace(",", ", "), *lines[:3]]),
        *make_archive_rows("beheaded.csv", [header, *lines[:3]], first=2),
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    history = [_random_payment(rng) for _ in range(2500)]
    history += [_random_local_payment(rng) for _ in range(900)]
    history += _extreme_payments(rng)
    history += _with_duplicates(rng, history, 700) + [history[0]] * 500

    new_payments = [_random_payment(rng) for _ in range(700)] + _extreme_payments(rng)
    events = (
        new_payments
        + _with_duplicates(rng, new_payments, 400)
        + _with_duplicates(rng, history, 200)
    )
    rng.shuffle(events)
    delays = [timedelta(hours=hours) for hours in (-900, 0, 1, 1, 24, 24.0001, 900)]
    feed = [
        row
        | {
            "feed_id": 3 * i,
            "received_at": (row["purchase_date"] or parse_timestamp(TIMESTAMPS[0]))
            + rng.choice(delays),
        }
        for i, row in enumerate(events)
    ]
    updates = [
        _random_merchant(rng)
        | {
            "update_id": 2 * i,
            "updated_at": parse_timestamp(rng.choice(TIMESTAMPS))
            + timedelta(seconds=rng.choice(OFFSET_SECONDS)),
            "is_deleted": rng.random() < 0.25,
        }
        for i in range(150)
    ]
    return {
        "historical_transactions": history,
        "merchants": [_random_merchant(rng) for _ in range(45)],
        "transaction_feed": feed,
        "merchant_updates": updates,
        "transaction_csv_lines": _build_csv_archive_rows(TRANSACTIONS, history[:400]),
        "merchant_csv_lines": _build_csv_archive_rows(
            MERCHANTS, [_random_merchant(rng) for _ in range(45)]
        ),
        "store_card_transactions": history,
        "installment_terms": [_random_merchant_terms(rng, i) for i in range(90)],
    }
