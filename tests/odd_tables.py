"""Small, low-cardinality input tables with frequent ties, duplicates and nulls.

All names, addresses, numbers and malformed lines are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SALES_HEADER

BATCHES = [f"BATCH_202601{day:02d}" for day in (8, 9, 17, 18, 19, 20, 21, 25)]

_CUSTOMERS = [f"C{n}" for n in range(12)] + [
    " C1 ",
    "c1",
    "C1\t",
    "",
    "  ",
    "UNKNOWN",
    None,
]
_PRODUCTS = [f"P{n}" for n in range(8)] + [" P1", "ｐ1", "", "UNKNOWN", None]
_NAMES = ["Made-up Mart", " Made-up Mart", "A", "Al", "", None, '𠮷 "x",\r\ny\\', "\\N"]
_AMOUNTS = [
    "100.00",
    "0.00",
    "-5.25",
    "19.99",
    "1234567890123456.78",
    "1234567890123456.79",
    None,
]
_DATE_TEXTS = [
    "2026-01-05",
    "2026-02-30",
    "2026-1-5",
    " 2026-01-05",
    "2026-01-05T10",
    "",
    '""',
]
_COUNT_TEXTS = ["1", "+2", "-3", "007", "2147483648", "2.5", " 4", "ten", ""]
_AMOUNT_TEXTS = [
    "10",
    "1.005",
    "-1.005",
    '"1,200.5"',
    ".5",
    "9999999999999999.995",
    "¥3",
    "",
]
_AMOUNT_TEXTS += ["1e3"]
_START = datetime(2026, 1, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir, seed=7):
    """Write all input tables to `output_dir` as Parquet and return the directory."""
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    tables = {
        "sales_transactions": generate_sales(rng),
        "customer_master": generate_customers(rng),
        "product_master": generate_products(rng),
        "sales_file_lines": _generate_file_lines(rng),
        "product_api_pages": _generate_pages(rng),
        "run_log": runs,
        "dq_check_log": _generate_checks(rng, runs),
        "watermark_log": _generate_watermarks(),
        "role_grants": _generate_grants(),
        "orders": _generate_orders(rng),
        "customer": _generate_accounts(),
    }
    types = {
        name: pa.int32() for name in ("quantity", "page_no", "attempt", "http_status")
    }
    types |= {"c_nationkey": pa.int32(), "net_amount": pa.decimal128(18, 2)}
    for name, records in tables.items():
        rng.shuffle(records)
        columns = {
            key: pa.array([r[key] for r in records], types.get(key))
            for key in records[0]
        }
        table = pa.table(columns)
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for part in range(3):
            pq.write_table(
                table.take(list(range(part, len(records), 3))), path / f"{part}.parquet"
            )
    return output_dir


def _random_landed_at(rng, batch_id):
    midnight = datetime.strptime(batch_id, "BATCH_%Y%m%d").replace(tzinfo=UTC)
    return midnight + timedelta(minutes=rng.choice([0, 59, 1439]))


def _random_arrival_batch(rng, natural_key):
    """Pick a batch for a master data row. Higher-numbered keys first arrive in later batches."""
    key_number = (
        int(natural_key[1:]) if natural_key and natural_key[1:].isdigit() else 0
    )
    return rng.choice(BATCHES[key_number % len(BATCHES) :])


def generate_sales(rng):
    rows = []
    for line in range(1200):
        batch_id = rng.choice(BATCHES[:-1])
        amount = rng.choice(_AMOUNTS)
        dates = [date(2026, 1, n) for n in (1, 3, 5, 8, 12)] + [
            date(1970, 1, 1),
            date(2062, 1, 1),
        ]
        row = {
            "sales_id": rng.choice(
                [f"U{line}"] * 6 + ["S0", "S1", "S2", " S1", "", None]
            ),
            "order_date": rng.choice([*dates, None]),
            "customer_id": rng.choice([*_CUSTOMERS, *["C0"] * 10, "NEVER"]),
            "product_id": rng.choice([*_PRODUCTS, *["P0"] * 5, "NEVER"]),
            "quantity": rng.choice([1, 1, 0, -2, 2_147_483_647, None]),
            "net_amount": amount and Decimal(amount),
            "currency": rng.choice(["JPY", "JPY", " jpy", "JPY\n", "", None]),
            "source_system": rng.choice(["ERP", "erp ", "", None]),
            "batch_id": batch_id,
            "source_file": f"{batch_id}_{line % 2}.csv",
            "line_no": line * 10_007,
            "landed_at": _random_landed_at(rng, batch_id),
        }
        if batch_id == BATCHES[0]:
            row["sales_id"] = row["sales_id"] or "S0"
        rows += [row] * rng.choice([1, 1, 1, 3])
    # Add two transactions whose keys collide when concatenated with a "|" delimiter.
    shared_fields = {
        "order_date": date(2026, 1, 12),
        "customer_id": "C0",
        "product_id": "P0",
    }
    for line, (system, sales_id) in enumerate([("A", "B|1"), ("A|B", "1")], 1):
        overrides = {
            "source_system": system,
            "sales_id": sales_id,
            "net_amount": Decimal(line),
        }
        rows.append(rows[0] | shared_fields | overrides | {"line_no": line})
    return rows


def generate_customers(rng):
    rows = []
    for customer_id in rng.choices(_CUSTOMERS, k=260):
        batch_id = _random_arrival_batch(rng, customer_id)
        modified_at = _START + timedelta(
            days=rng.randrange(14), minutes=rng.choice([0, 1439])
        )
        rows.append(
            {
                "customer_id": customer_id,
                "customer_name": (
                    rng.choice(_NAMES) if rng.random() < 0.3 else _NAMES[0]
                ),
                "region": rng.choice(["East", "East ", "", None]),
                "channel": rng.choice(["Vending", "Retail", "Retail", "Retail"]),
                "last_modified": None if rng.random() < 0.03 else modified_at,
                "contact_email": rng.choice(
                    ["kim@example.com", "a@b@example.org", "kim", None]
                ),
                "contact_phone": rng.choice(["000-0000", "0", "", None]),
                "batch_id": batch_id,
                "landed_at": _random_landed_at(rng, batch_id),
            }
        )
    return rows + rows[:10]


def generate_products(rng):
    rows = []
    for product_id in rng.choices(_PRODUCTS, k=160):
        batch_id = _random_arrival_batch(rng, product_id)
        effective_date = date(2026, 1, 1 + rng.randrange(12))
        rows.append(
            {
                "product_id": product_id,
                "product_name": rng.choice(_NAMES) if rng.random() < 0.2 else "Tea",
                "brand": "Leaf",
                "category": rng.choice(["Drinks", "Drinks", "", None]),
                "status": rng.choice(["ACTIVE", " active", "ACTIVE", "Paused", None]),
                "effective_date": None if rng.random() < 0.03 else effective_date,
                "batch_id": batch_id,
                "landed_at": _random_landed_at(rng, batch_id),
            }
        )
    return rows + rows[:10]


def _generate_file_lines(rng):
    def make_line():
        ids = [
            rng.choice(["X1", " X2 ", " ", '"a,b"', '"say ""hi"""', "\\N", ""])
            for _ in "123"
        ]
        typed_fields = [
            rng.choice(texts) for texts in (_DATE_TEXTS, _COUNT_TEXTS, _AMOUNT_TEXTS)
        ]
        fields = [
            ids[0],
            typed_fields[0],
            *ids[1:],
            *typed_fields[1:],
            " jpy",
            "erp",
            "PROMO",
            "extra",
        ]
        data_line = ",".join(fields[: rng.choice([3, 8, 8, 8, 9, 10])])
        return rng.choice(
            [data_line] * 12 + ["", "   ", "\t", "# a note", SALES_HEADER, ",,,"]
        )

    headers = {
        ("sales", "plain.csv"): SALES_HEADER,
        ("sales", "with space+%41 (2).csv"): f"\ufeff{SALES_HEADER},promo_code",
        ("sales", "[odd]{name}=1.csv"): f"{SALES_HEADER},PROMO_CODE",
        ("sales", "_late.csv"): SALES_HEADER,
        ("sales", ".x.csv"): SALES_HEADER,
        ("sales", "s 10:30.csv"): SALES_HEADER,
        ("sales", "blank first line.csv"): "",
        ("sales/year=2025", "old.csv"): SALES_HEADER,
        ("sales", "upper.CSV"): SALES_HEADER,
        ("sales", "partial.csv.tmp"): SALES_HEADER,
        ("sales/archive", "plain.csv"): SALES_HEADER,
        ("returns", "other.csv"): SALES_HEADER,
    }
    contents = {
        file: [header, *(make_line() for _ in range(60))]
        for file, header in headers.items()
    }
    contents["sales", "header_only.csv"] = [SALES_HEADER]
    return [
        {"folder": folder, "file_name": name, "line_no": line_no, "line_text": text}
        for (folder, name), lines in contents.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_pages(rng):
    def make_response_body():
        records = [
            {
                "product_id": rng.choice(_PRODUCTS),
                "product_name": rng.choice(_NAMES),
                "effective_date": rng.choice([*_DATE_TEXTS, None]),
                "extra": {"nested": [1]},
            }
            for _ in range(rng.choice([0] + [1, 2, 3] * 4))
        ]
        body = json.dumps({"data": records, "page": 1}, indent=rng.choice([None, 2]))
        malformed_bodies = [
            body[:-1],
            body + "x",
            f"[{body}]",
            '{"data": {}}',
            "<html>",
            "",
            None,
        ]
        return rng.choice(malformed_bodies) if rng.random() < 0.3 else body

    return [
        {
            "pull_id": pull_id,
            "page_no": page_no,
            "attempt": attempt,
            "http_status": rng.choice([200] * 6 + [503, None]),
            "body": make_response_body(),
        }
        for pull_id in range(20)
        for page_no in (0, 1, 2, 3, 5, 101)
        for attempt in (1, 2)
    ]


def _generate_runs(rng):
    rows = []
    for i in range(300):
        started_at = datetime(2026, 1, 22, tzinfo=UTC) + timedelta(
            hours=3 * rng.randrange(80)
        )
        duration_seconds = rng.choice([60, 6 * 3600, 6 * 3600 + 0.5, None])
        rows.append(
            {
                "run_id": f"run-{i}",
                "pipeline_name": rng.choice(["standardize", "gold_load"]),
                "batch_id": rng.choice([*BATCHES, None]),
                "layer": rng.choice(["gold", "resolution", "silver", "Gold", None]),
                "target_object": rng.choice(["a.gold.fact_sales"] * 3 + ["", None]),
                "status": rng.choice(
                    ["OK", "OK", "FAILED", "STARTED", "DQ_FAILED", "failed"]
                ),
                "rows_read": rng.choice([0, 10, 1000, None]),
                "rows_written": rng.choice([0, 0, 100, 150, 50, -100, None]),
                "rows_rejected": rng.choice([0, None]),
                "started_at": started_at,
                "completed_at": duration_seconds
                and started_at + timedelta(seconds=duration_seconds),
                "duration_seconds": duration_seconds and float(duration_seconds),
                "error_message": rng.choice(["made-up\nerror", None]),
                "catalog_name": rng.choice(["a", "", None]),
                "environment": rng.choice(["prod", None]),
            }
        )
    return rows


def _generate_checks(rng, runs):
    rows = []
    for i in range(400):
        run = rng.choice([*runs, *runs[:1] * 150])
        rows.append(
            {
                "check_id": f"check-{i}",
                "run_id": rng.choice([run["run_id"]] * 9 + ["unlogged"]),
                "batch_id": run["batch_id"],
                "check_name": rng.choice(["not_null.id", "row_count_min"]),
                "target_table": rng.choice(["a", "A"]),
                "column_name": rng.choice(["id", None]),
                "check_status": rng.choice(
                    ["PASSED", "FAILED", "FAILED", "WARNING", "ERROR"]
                ),
                "expected_value": "0",
                "actual_value": rng.choice(["3", None]),
                "row_count": rng.choice([3, None]),
                "checked_at": run["started_at"]
                + timedelta(hours=rng.choice([-1, 0, 1, 24, 25])),
                "severity": rng.choice(["error", "error", "warning", None]),
            }
        )
    return rows


def _generate_watermarks():
    watermarks = [
        ("customer_master", _START + timedelta(days=5)),
        ("customer_master", _START),
        ("customer_master", None),
        ("Customer_Master", _START + timedelta(days=9)),
        ("sales_transactions", _START + timedelta(days=400)),
        ("elsewhere", None),
    ]
    return [
        {"source_table": name, "watermark_value": watermark}
        for name, watermark in watermarks
    ]


def _generate_grants():
    grants = [
        ("sales_east", "", "*"),
        ("sales_east", "", "*"),
        ("sales_east", "east", "*"),
        ("sales_east", None, "*"),
        ("sales_east", "UNKNOWN", "UNKNOWN"),
        ("channel_vending", "*", "Vending"),
        ("auditor", "*", "*"),
    ]
    return [
        dict(zip(("role_name", "region", "channel"), grant, strict=True))
        for grant in grants
    ]


def _generate_orders(rng):
    timestamps = [
        datetime(1995, 12, 31, 23, 59),
        datetime(1996, 1, 1),
        datetime(2001, 8, 1, 12),
        None,
    ]
    prices = [1.005, -2.675, 0.1 + 0.2, 1e17, float("nan"), float("inf"), None]
    return [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([-1, 2, 10, 10, 10, 99, None]),
            "o_orderstatus": rng.choice(["O", " F ", None]),
            "o_totalprice": rng.choice(prices),
            "o_orderdate": rng.choice(timestamps),
            "o_orderpriority": rng.choice([" 1-urgent", "", None]),
        }
        for key in range(80)
    ]


def _generate_accounts():
    return [
        {"c_custkey": key, "c_name": name, "c_nationkey": 1, "c_mktsegment": "RETAIL"}
        for key, name in [(-1, "Made-up A"), (2, None), (10, "Made-up B"), (11, "")]
    ]
