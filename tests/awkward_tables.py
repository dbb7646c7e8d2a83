"""Small test tables with many data quality issues. All values, valid or corrupt, are synthetic.

Values are sampled from short lists so that duplicates, conflicts, ties and hot keys are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from truetally.schemas import FEEDS

VALID_CHANNELS = [
    "Google Ads",
    "Meta Ads",
    "Google Ads",
    "META ADS",
    " email ",
    "Organic",
]
DIRTY_CHANNELS = [
    "google_ads",
    "_Meta Ads",
    "Gogle Ads",
    "\xa0Email",
    "Email\t",
    "店頭",
    "",
    None,
]
VALID_AMOUNTS = [
    "10.00",
    "10.00",
    "25.5",
    "1.005",
    " 7 ",
    "+3.",
    ".5",
    "1e2",
    "1E2",
    "0",
    "0.004",
]
DIRTY_AMOUNTS = ["", "  ", None, "-5.25", "$12.50", "12,50", "1.2.3"]
DIRTY_AMOUNTS += ["5-", "N/A", "3.50 USD", "1\t", "1_0", "9" * 9]
VALID_TIMESTAMPS = [
    "01/05/2024 09:05",
    "1/5/2024 9:5",
    "10/03/2024 02:30",
    "1/1/2025 0:00",
    "2/5/2024 0:00",
]
DIRTY_TIMESTAMPS = [
    "31/02/2024 09:05",
    "01/05/2024 24:00",
    "01/05/24 09:05",
    " 01/05/2024 09:05",
    "01/05/2024 09:05\n",
    "01/05/2024 09:05:00",
    "01/01/2025 00:01",
    "2024-05-01 09:05",
    'a "quoted",\r\nbroken\\ time',
    "",
    None,
]
VALID_DATES = [
    "01/05/2024",
    "1/5/2024",
    " 02/05/2024 ",
    "10/03/2024",
    "29/02/2024",
    "01/01/2042",
]
DIRTY_DATES = [
    "2024-05-01",
    "2024-5-1",
    "29/02/2023",
    "01.05.2024",
    "01/05/0000",
    "",
    None,
]
VALID_NAMES = ["Mug", "MUG", " Mug", 'Lamp, 18"', "Décor", "DÉCOR", ""]
DIRTY_NAMES = [None, "x" * 101, " " + "x" * 100, "\u3000Mug\t"]
METRICS = [
    "ROAS",
    "roas",
    "CPA",
    "CTR",
    "Conversion Rate",
    " CPA",
    "Bounce",
    "BOUNCE",
    "",
]
DIRTY_IDS = [None, "", " ", "None", "T" * 21, "\tT1"]
DIRTY_LINES = [
    "",
    " ",
    "END",
    'a,b"c,d,e,f,g',
    '"a"b,c,d,e,f,g',
    '"open,b,c,d,e,f',
    ",,,,,",
    ",,,,",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    staging = _generate_staging_tables(rng)
    return {
        "channels": [
            (11, "Google Ads"),
            (2, "Meta Ads"),
            (3, "Email"),
            (4, "Organic"),
            (6, "TV"),
        ],
        "export_lines": _generate_export_lines(rng, staging),
        **staging,
        **_generate_warehouse_tables(rng),
    }


def _sample_value(rng: random.Random, common_values: list, edge_values: list):
    return rng.choice(common_values if rng.random() < 0.88 else edge_values)


def _random_id(rng: random.Random, prefix: str, cardinality: int) -> str:
    number = 0 if rng.random() < 0.15 else rng.randrange(cardinality)
    return _sample_value(
        rng, [f"{prefix}{number}"], [f"{prefix.lower()}{number}", f" {prefix}{number}"]
    )


def _with_duplicates(rng: random.Random, originals: list[tuple]) -> list[tuple]:
    case_variants = [
        tuple(value.swapcase() if isinstance(value, str) else value for value in row)
        for row in rng.sample(originals, 25)
    ]
    rows = (
        originals + case_variants + rng.choices(originals, k=30) + [originals[0]] * 40
    )
    return rng.sample(rows, len(rows))


def _generate_staging_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_amount() -> str | None:
        return _sample_value(rng, VALID_AMOUNTS, DIRTY_AMOUNTS)

    def sample_date_and_channel() -> tuple:
        return _sample_value(rng, VALID_DATES, DIRTY_DATES), _sample_value(
            rng, VALID_CHANNELS, DIRTY_CHANNELS
        )

    orders = [
        (
            _sample_value(rng, [_random_id(rng, "T", 700)], DIRTY_IDS),
            _sample_value(rng, [_random_id(rng, "C", 300)], DIRTY_IDS),
            _sample_value(rng, VALID_TIMESTAMPS, DIRTY_TIMESTAMPS),
            _sample_value(rng, VALID_CHANNELS, DIRTY_CHANNELS),
            sample_amount(),
            _sample_value(rng, VALID_NAMES, DIRTY_NAMES),
        )
        for _ in range(400)
    ]
    orders.append(("RESENT", "C1", "01/05/2024 09:05", "Email", "10", "Mug"))
    spend = [
        (
            *sample_date_and_channel(),
            _sample_value(rng, VALID_NAMES, DIRTY_NAMES),
            sample_amount(),
            sample_amount(),
        )
        for _ in range(200)
    ]
    alerts = [
        (
            *sample_date_and_channel(),
            _sample_value(rng, METRICS, [None, "m" * 31]),
            rng.choice(["Yes", "No", " yEs ", "Y", "", None]),
            sample_amount(),
            sample_amount(),
        )
        for _ in range(120)
    ]
    return {
        "staging_orders": _with_duplicates(rng, orders),
        "staging_spend": _with_duplicates(rng, spend),
        "staging_alerts": _with_duplicates(rng, alerts),
    }


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    edge_dates = [
        date(1970, 1, 1),
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2025, 1, 1),
    ]
    edge_dates += [
        date(2024, 5, 1),
        date(2024, 5, 2),
        date(2024, 6, 20),
        date(2025, 1, 2),
    ]

    def sample_date() -> date:
        return _sample_value(
            rng, [date(2024, 2, 20) + timedelta(rng.randrange(35))], edge_dates
        )

    def sample_channel_id() -> int:
        return _sample_value(rng, [11, 11, 2], [3, 4, 99])

    def sample_amount() -> Decimal:
        base_amount = Decimal(rng.randrange(500, 6000)) / 100
        return _sample_value(
            rng, [base_amount], [Decimal(0), Decimal(0), -base_amount, base_amount * 40]
        )

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            seconds=rng.choice([60, 300, 300.5]) * rng.randrange(-20, 20)
        )

    orders = [
        (
            _random_id(rng, "T", 2000),
            _sample_value(rng, [_random_id(rng, "C", 80)], [None, "", " "]),
            datetime.combine(sample_date(), datetime.min.time())
            + timedelta(hours=rng.choice([0, 0, 13])),
            sample_channel_id(),
            _sample_value(rng, [sample_amount()], [None]),
            _sample_value(rng, VALID_NAMES, [None]),
        )
        for _ in range(400)
    ]
    for timestamp in (
        datetime(2024, 3, 1),
        datetime(2024, 3, 10, 2),
        datetime(1970, 1, 1),
    ):
        orders += [
            (
                _random_id(rng, "B", 40),
                _random_id(rng, "C", 2),
                add_jitter(timestamp),
                2,
                Decimal(10),
                "Mug",
            )
            for _ in range(40)
        ]
    orders = _with_duplicates(rng, orders)
    orders.append(("RESENT", "C1", datetime(2024, 5, 1, 9, 5), 3, Decimal(10), "Mug"))

    spend = [
        (
            sample_date(),
            sample_channel_id(),
            rng.choice(VALID_NAMES),
            sample_amount(),
            sample_amount(),
        )
        for _ in range(300)
    ]
    spend += [
        (date(2024, 3, day), 2, "Paused", Decimal(0), Decimal(0))
        for day in (26, 27, 28, 30)
    ]
    alerts = [
        (
            sample_date(),
            sample_channel_id(),
            rng.choice(METRICS),
            rng.randrange(2),
            sample_amount(),
            sample_amount(),
        )
        for _ in range(150)
    ]
    quality_log = [
        (
            rng.choice(["staging_orders", "staging_spend"]),
            rng.choice(["exact_duplicate", "null_revenue", "Null_Revenue"]),
            _sample_value(rng, [rng.choice(orders)[0].lower()], DIRTY_IDS),
            None,
            _sample_value(
                rng, [datetime(2024, 3, rng.randrange(1, 12), 2, 30)], [None]
            ),
        )
        for _ in range(100)
    ]

    def add_surrogate_keys(rows: list[tuple]) -> list[tuple]:
        return [(3 * row_number, *row) for row_number, row in enumerate(rows, 1)]

    return {
        "warehouse_orders": orders,
        "warehouse_spend": add_surrogate_keys(_with_duplicates(rng, spend)),
        "warehouse_alerts": add_surrogate_keys(_with_duplicates(rng, alerts)),
        "data_quality_log": add_surrogate_keys(quality_log),
    }


def format_csv_line(values: tuple, quote_all: bool = False) -> str:
    fields = [" ".join((value or "").splitlines()) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set('",')
            else field
        )
        for field in fields
    )


def _generate_export_lines(
    rng: random.Random, staging: dict[str, list[tuple]]
) -> list[tuple]:
    files = {}
    for feed, schema in FEEDS.items():
        lines = [
            format_csv_line(row, rng.random() < 0.3)
            for row in staging[f"staging_{feed}"]
        ]
        header_names = [name.replace("_", " ").title() for name in schema.names]
        header = ",".join(header_names)
        files |= {
            f"{feed}_a.csv": ["\ufeff" + header, *lines[3:], *DIRTY_LINES, header],
            f"{feed}_b.csv": [
                format_csv_line(schema.names, quote_all=True),
                *lines[:3],
            ],
            f"{feed}_resent.csv": [
                ",".join(reversed(header_names)),
                "",
                lines[0],
                "",
                *lines[1:3],
            ],
            f"{feed}_reordered.csv": [f"{header},,Channel,Extra", *reversed(lines[:3])],
            f"{feed}_repeated.csv": [",".join(header_names[1:]), *lines[:3], lines[2]],
            f"{feed}_header_only.csv": [header],
        }
    files["returns_a.csv"] = ["Id,Reason", "1,broken"]
    arrival_times = {
        file_name: datetime(2024, 12, rng.randrange(1, 3)) for file_name in files
    }
    lines = [
        (
            file_name,
            line_number,
            file_name.split("_")[0],
            arrival_times[file_name],
            text,
        )
        for file_name, file_lines in files.items()
        for line_number, text in enumerate(file_lines, 1)
    ]
    return rng.sample(lines, len(lines))
