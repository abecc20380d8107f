"""Generate a synthetic test delivery that covers the edge cases allowed in the raw tables.

Values are sampled from small pools, so ties, duplicate keys and nulls are common. The data is also
skewed: one ticker accounts for a third of the rows.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.sources.raw import SCHEMAS, raw_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

SHARE_TICKERS = [f"A{number:02}" for number in range(24)]
TICKERS = (
    ["ZQX"] * 16
    + SHARE_TICKERS
    + ["ỔẶẸ", "𝐀𝐁𝐂", "ＡＢ", "zqx", " A01", "CZQX2601", "O'K", ""]
)
TIMESTAMPS = [
    datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    for text in (
        "2026-03-08 02:30:00",
        "2026-06-01 00:00:00",
        "2026-06-01 23:59:59.999999",
        "2026-07-31 23:59:59.999999",
        "2026-08-01 00:00:00",
        "2026-08-01 00:00:00.000001",
    )
]
TRADING_DAYS = [
    datetime(2021, 8, 31, 23, 59, tzinfo=timezone.utc),
    *(
        datetime(2021, 9, 1, tzinfo=timezone.utc) + timedelta(days=n**2)
        for n in range(30)
    ),
    datetime(2026, 8, 31, 23, 59, tzinfo=timezone.utc),
    datetime(2026, 9, 1, tzinfo=timezone.utc),
]
NULL_LIKE_VALUES = [None, "", " \t\xa0", "nan", " NaN\n", "<NA>", "None", "null", "N/A"]
TEXTS = [*NULL_LIKE_VALUES, "Một", ' Hai, "ba"\r\nbốn\u3000', "a\\b"]
AMOUNTS = [
    None,
    0.0,
    -4e6,
    1.0,
    8.0,
    1.005,
    200.0,
    -2.5e9,
    1.25e8,
    1e10,
    3e10,
    1.234567891e15,
]
FRACTIONS = [
    None,
    0.0,
    1.0,
    -1.0,
    0.1,
    0.15,
    0.12345,
    0.00125,
    -0.00001,
    1.005,
    2.0,
    3.5,
    34.0,
]
STATEMENT_TYPES = [
    "balance_sheet",
    "income_statement",
    "cash_flow",
    "ratio",
    "BS_and_IS",
    "",
]
DATASETS = ["overview", "shareholders", "officers", "ratio_summary", "price_history"]
PERIOD_COLUMNS = [f"y{year}" for year in range(2015, 2026)] + ["y2025_q4", "y2026_q1"]

RULES = [
    ("net_revenue", "doanh thu thuần", ["10", "1"]),
    ("gross_profit", "lợi nhuận gộp", ["20"]),
    ("net_income", "lợi nhuận sau thuế", ["60"]),
    ("total_assets", "tổng tài sản", ["100", "270"]),
    ("total_liabilities", "nợ phải trả", ["300", "310"]),
    ("total_equity", "vốn chủ sở hữu", ["400"]),
    ("current_assets", "tài sản ngắn hạn", ["100"]),
    ("current_liabilities", "nợ ngắn hạn", ["310"]),
    ("retained_earnings", "100% 'giữ_lại'", []),
    ("cash_and_equivalents", "tương đương tiền", ["110"]),
    ("short_term_investments", "đầu tư ngắn hạn", ["120"]),
    ("receivables", "phải thu ngắn hạn", ["130"]),
    ("inventory", "hàng tồn kho", ["140"]),
    ("fixed_assets", "tài sản cố định", ["220"]),
]
PLACES = [
    (3, "tp.ltr", "Tp.Ltr", 15.5, 105.1),
    (1, "lam triều", "Lam Triều", 15.5, 105.1),
    (2, "ltr", "Ltr", 15.5, 105.1),
    *(
        (10 + number, f"xã {number}", f"Xã {number}", 10.0 + number, 106.0)
        for number in range(6)
    ),
]

PHRASES = [phrase for _, phrase, _ in RULES]
LINE_VALUE_CHOICES = {
    "ticker": [ticker for ticker in TICKERS if ticker not in SHARE_TICKERS[-3:]],
    "statement_type": STATEMENT_TYPES,
    "period": ["year", "quarter", ""],
    "retrieved_at": TIMESTAMPS,
    "item": [
        *(
            None,
            "",
            "Doanh thu thuần",
            "Doanh thu khác",
            unicodedata.normalize("NFD", PHRASES[0]),
        ),
        *(f" 1. {phrase.upper()}" for phrase in PHRASES),
    ],
    "item_id": [
        None,
        None,
        "",
        "x",
        "1",
        "01",
        "20",
        "21",
        "60",
        "100",
        "300",
        "310",
        "400",
    ],
}
NAMES = [
    None,
    "",
    "Ông",
    "Ông  An",
    "AN\xa0",
    "Bà Bà Bảy",
    unicodedata.normalize("NFD", "Bà Bảy"),
]

# Maps each table to its base row count and the per-column value pools that override the defaults.
TABLE_SPECS = {
    "listing_records": (
        300,
        {
            "ticker": [*TICKERS, None, "\xa0", "a02\n", "ổặẹ"],
            "exchange": [
                "HOSE",
                "HOSE",
                "Sàn hose",
                "UPCoM (HNX)",
                " upcom",
                "OTC",
                "\t",
                None,
            ],
            "isin": [None, " "] * 40
            + [f" vn{n}" for n in range(30)]
            + ["VN1", "A03::HOSE"],
            "status": [None, "active", "active", "Active", "delisted", ""],
            "source_name": ["a", "a", "b", "b", " ", "", None],
        },
    ),
    "statement_sheets": (
        900,
        {**LINE_VALUE_CHOICES, "backend": ["KBS", "VCI", "VCI", "kbs"]}
        | dict.fromkeys(PERIOD_COLUMNS, AMOUNTS + [None] * 12),
    ),
    "statement_lines": (
        2500,
        {
            **LINE_VALUE_CHOICES,
            "source_name": ["a"],
            "report_period": [
                "2025-Năm",
                "2024-Năm",
                "2025",
                "2025-Q4",
                "2026-Q1",
                "2026-q1",
            ],
        },
    ),
    "company_overviews": (
        130,
        {
            "retrieved_at": [
                *(
                    None,
                    "",
                    "unknown",
                    "2026-13-01T00:00:00+00:00",
                    "2026-06-01T05:30:00",
                ),
                *(
                    "2026-06-01T12:00:00.000000+07:00",
                    "2026-06-01T05:00:00.000000+00:00",
                ),
                "2026-06-01T06:00:00Z",
            ],
            "symbol_vci": [None, "x"],
            "symbol_kbs": [None, ""],
            "sector_vci": [
                None,
                "Chưa phân ngành",
                "Chưa phân loại",
                "Điện",
                "điện ",
                "nan",
            ],
            "address_kbs": [
                None,
                "",
                "TP.LTR",
                "Xã 1, LAM TRIỀU",
                *(p[2] for p in PLACES),
            ],
            "prev_insight_vci": [
                None,
                "{}",
                "{'rating': 'BUY'",
                " {}",
                "{'targetPrice': 1}",
            ],
        },
    ),
    "company_officers": (
        400,
        {
            "officer_source": ["VCI", "KBS", "other"],
            "officer_name": NAMES,
            "name": NAMES,
        }
        | {"from_date": [None, "N/A", "2019", "0219", "2019\n", "20190"]},
    ),
    "company_shareholders": (
        250,
        {
            "quantity": [None, 0],
            "update_date": [None, ""],
            "share_own_percent": [None, 0.0, -0.1, 0.5, 0.6, 0.6, 0.7],
        },
    ),
    "ratio_summaries": (
        260,
        {
            "year": [
                None,
                "",
                "2023",
                "2024",
                "2025",
                "2025",
                "2026",
                "2026\n",
                " 2026",
            ],
            "quarter": [None, 0, 1, 1, 1, 2, 3, 4, 4, 4, 5],
            "ratio_type": ["RATIO_YEAR"] * 12 + TEXTS,
            "market_cap": AMOUNTS,
        }
        | dict.fromkeys(
            ["roe", "roa", "debt_to_equity", "gross_margin", "after_tax_profit_margin"],
            FRACTIONS,
        ),
    ),
    "price_history": (
        400,
        {
            "time": [None, *TRADING_DAYS],
            "open": [None],
            "close": [None, None, 0.0, 10.0, 12.5, 9.1],
        },
    ),
    "metric_pages": (
        20,
        {"url": ["u"], "http_status": [200, 404], "html": [None, "", "<tr id"]},
    ),
    "fetch_manifest": (
        400,
        {
            "dataset": STATEMENT_TYPES + DATASETS,
            "period": [None, "year", "quarter", "all"],
            "row_count": [0, 1, 2],
            "status": ["ok", "OK", "empty", "error"],
        },
    ),
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "bigint": [None, 0, 7],
    "int": [None],
    "double": AMOUNTS,
    "boolean": [None, True, False],
    "date": [None, None, date(2015, 6, 1), date(2026, 6, 1)],
    "timestamp": TIMESTAMPS,
}


def write_edge_case_delivery(folder, seed=7, scale=1.0):
    """Write all raw tables to ``folder`` and return its path. ``scale`` multiplies base row counts."""
    rng = random.Random(seed)
    for table, (row_count, choices) in TABLE_SPECS.items():
        rows = [
            _generate_row(table, row_id, choices, rng)
            for row_id in range(int(row_count * scale))
        ]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        _write(
            folder,
            table,
            rows
            + (
                _generate_complete_balance_sheets(seed)
                if table == "statement_lines"
                else []
            ),
        )
    for table, rows in {"measure_rules": RULES, "place_keywords": PLACES}.items():
        _write(
            folder, table, [dict(zip(_get_column_types(table), row)) for row in rows]
        )
    return str(folder)


def _generate_complete_balance_sheets(seed):
    """Generate balance sheet lines concentrated in a few loads, so each load has all its totals."""
    overrides = {
        "ticker": SHARE_TICKERS[:3],
        "statement_type": ["balance_sheet"],
        "period": ["year"],
        "report_period": ["2023-Năm", "Kỳ trước"],
        "retrieved_at": TIMESTAMPS[:2],
        "source_name": ["a"],
    }
    rng = random.Random(seed)
    return [
        _generate_row("statement_lines", 0, LINE_VALUE_CHOICES | overrides, rng)
        for _ in range(500)
    ]


def _get_column_types(table):
    columns = dict(column.split() for column in SCHEMAS[table].split(","))
    return columns | dict.fromkeys(
        PERIOD_COLUMNS if table == "statement_sheets" else [], "double"
    )


def _generate_row(table, row_id, choices, rng):
    choices = {"ticker": TICKERS, "row_id": [row_id]} | choices
    row = {
        column: rng.choice(choices.get(column) or VALUES_BY_TYPE[dtype])
        for column, dtype in _get_column_types(table).items()
    }
    if "document_id" in row:
        if table != "fetch_manifest":
            dataset = next(dataset for dataset in DATASETS if dataset[:5] in table)
            row |= {
                "dataset": dataset,
                "source_name": "feed",
                "source_url": "https://feed.example",
            }
        fetched_at = rng.choice(TIMESTAMPS)
        row["document_id"] = (
            f"{row['ticker']}_{row['dataset']}_{fetched_at:%Y%m%d%H%M%S}"
        )
    if table == "company_overviews" and rng.random() < 0.7:
        row["organ_name_vci"] = f"Công ty {row['ticker']} "
    if table == "company_shareholders" and rng.random() < 0.9:
        row["share_holder"] = f"\tCÔNG TY {rng.choice(SHARE_TICKERS[:12])}"
    return row


def _write(folder, table, rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in _get_column_types(table).items()
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), raw_path(folder, table))
