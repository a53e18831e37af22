"""Small tables of edge-case rows: nulls, ties, duplicates, whitespace padding and hot keys.

All names, numbers and malformed lines are synthetic test data.
"""

from datetime import date, datetime
from random import Random

from smelthouse import schemas

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    "Adda",
    "Ida",
    f"{NO_BREAK}Ada ",
    "Ada\t",
    "Zoë",
    "𠮷田",
    "ﬀ",
]
LONG_NAMES = [
    'Lind, "Jr."\\',
    "Lind",
    "Lind",
    "Lynd",
    "Lin",
    f"Lind{WIDE_SPACE}",
    "a\r\nb\n",
    None,
]
CUSTOMER_IDS = [None, -3, *range(1, 25), *[7] * 12]
CUSTOMER_NUMBERS = [
    "",
    "K1 ",
    "NASK2",
    *(f"K{number}" for number in range(1, 12)),
    *["K3"] * 6,
]
DAYS = [None, date(1000, 1, 1), date(2020, 2, 29), date(2023, 7, 1), date(2024, 1, 1)]
BIRTH_DAYS = [
    None,
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(2000, 2, 29),
    date(2025, 4, 1),
]
PRODUCT_NUMBERS = [f"P-{number}" for number in range(8)]
NUMERIC_DATES = [
    *(
        None,
        0,
        -2024011,
        2024011,
        202401010,
        18991231,
        19000229,
        20230229,
        20241301,
        20240100,
    ),
    *(
        20230315,
        20230701,
        20230705,
        20240229,
        20240315,
        20240320,
        20240630,
        20240701,
        20241231,
    )
    * 3,
]
LOAD_TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 6),
    datetime(2025, 1, 20, 12),
]
FIELD_TEXTS = {
    "bigint": ["1", "-20", "007", '"5"', "", '""'] * 6
    + ["+1", " 1", "1.5", "9" * 19, "١"],
    "date": ["2024-02-29", "1999-12-31", ""] * 5
    + ["2023-02-29", "2024-2-9", "01.02.2024"],
    "string": ["x", "Yes", '"a,b"', '"a""b"', " y ", "", '""""', "\\"] * 4
    + ['a"b', '"a', '"a"b'],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = Random(seed)

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
        return rng.sample(rows + rows[: count // 8], count + count // 8)

    customer_values = (
        CUSTOMER_NUMBERS,
        NAMES,
        LONG_NAMES,
        [None, "S", "m ", f"{NO_BREAK}s", "S\t", "X"],
        [None, "", "F", " f", "M", "Male"],
        DAYS,
    )
    categories = ("AB-CD", "AB_CD", "EF-GH")
    product_keys = [
        f"{category}-{n}" for category in categories for n in PRODUCT_NUMBERS
    ]
    product_values = (
        [None, *range(30)],
        [
            "AB",
            "XY-ZZ-P-7",
            *product_keys[:20],
            *[product_keys[0]] * 10,
            *[None] * (seed % 2),
        ],
        [None, "Tent", " Tent", "Mat\t", f"Mat{NO_BREAK}"],
        [None, -5, 0, 3, 40],
        [None, "M ", "r", "S", f"T{WIDE_SPACE}", "Q", "M\t"],
        DAYS,
        DAYS,
    )
    sales_values = (
        [None, "", " O1", *(f"O{number}" for number in range(30)), *["O2"] * 15],
        [None, "", "p-1", "P-1 ", "P-99", *PRODUCT_NUMBERS, *PRODUCT_NUMBERS[1:5] * 3],
        [*CUSTOMER_IDS, 26, 27, 28, 99],
        *[NUMERIC_DATES] * 3,
        [None, -7, 0, 5, 7, 10, 20],
        [None, -2, 0, 1, 2, 2],
        [None, -5, 0, 5, 10, 10, 1, 100],
    )
    valid_date_sales_values = (
        *sales_values[:3],
        [20250102],
        [0, 20250105],
        [20250109],
        *sales_values[6:],
    )
    return {
        schemas.CUSTOMERS: generate_rows(70, CUSTOMER_IDS, *customer_values),
        schemas.PRODUCTS: generate_rows(60, *product_values),
        schemas.SALES: generate_rows(700, *sales_values),
        schemas.DEMOGRAPHICS: generate_rows(
            24,
            [
                None,
                "nasK1",
                "NASNASK2",
                "NAS",
                "NASK4",
                "NASK5",
                "K99",
                *CUSTOMER_NUMBERS,
            ],
            [*BIRTH_DAYS, date(2025, 4, 2)],
            [None, "", "F", "female ", "M", f"{NO_BREAK}MALE", "x"],
        ),
        schemas.LOCATIONS: generate_rows(
            16,
            [
                None,
                "K-1",
                "K--2",
                "K\N{EN DASH}3",
                "K-3",
                "K4",
                "K-99",
                "-",
                *["K-5"] * 4,
            ],
            [None, "", NO_BREAK, "DE", " US ", "USA", "usa", "US\t", "Chile "],
        ),
        schemas.CATEGORIES: generate_rows(
            8,
            [None, "AB_CD", "EF_GH", "ef_gh", "UN_US"],
            [None, "Camp", "Camp ", "Snow"],
            [None, " Mats", "Tents"],
            [None, "Yes", " no", "T", "0", "maybe", "y\t"],
        ),
        schemas.CUSTOMER_DELIVERIES: generate_rows(
            60, [*CUSTOMER_IDS, *[0, 26, 27] * 3], *customer_values, LOAD_TIMES
        ),
        schemas.PRODUCT_DELIVERIES: generate_rows(30, *product_values, LOAD_TIMES),
        schemas.SALES_DELIVERIES: [
            *generate_rows(120, *sales_values, LOAD_TIMES),
            *generate_rows(
                16,
                *valid_date_sales_values,
                [datetime(2025, 1, 9), datetime(2025, 1, 10)],
            ),
        ],
        schemas.LANDING_LINES: _generate_landing_lines(rng),
        schemas.ERASURE_REQUESTS: generate_rows(
            8, [1, 2], [*CUSTOMER_IDS, 27, 555], DAYS
        ),
    }


def _generate_landing_lines(rng: Random) -> list[tuple]:
    rows = []
    for file_index in range(36):
        table = rng.choice(list(schemas.SOURCES))
        columns = [(c.name, c.dataType.simpleString()) for c in schemas.SOURCES[table]]
        columns = rng.choice(
            [
                columns,
                columns[::-1],
                columns[1:],
                [("extra", "string"), *columns, ("", "bigint")],
                [*columns, (columns[0][0].upper(), "string")],
                [(f'"{name.upper()}"', data_type) for name, data_type in columns],
            ]
        )
        header = ",".join(name for name, _ in columns)
        body = [
            ",".join(rng.choice(FIELD_TEXTS[data_type]) for _, data_type in columns)
            + rng.choice([""] * 9 + [",", "\r"])
            for _ in range(rng.choice([0, 2, 12]))
        ]
        edge_case_headers = [
            BYTE_ORDER_MARK + header,
            "",
            f'"{header}',
            header.replace(",", ";"),
        ]
        lines = [rng.choice([header] * 8 + edge_case_headers), *body]
        lines += rng.sample(["", header, BYTE_ORDER_MARK], rng.choice([0, 0, 2]))
        path_prefix = rng.choice([f"{table}/2025-01-01/"] * 10 + ["other/", table])
        start, eol = rng.choice([1] * 10 + [0, 2]), rng.choice(["", "\r"])
        rows += [
            (f"{path_prefix}{file_index}.csv", n, line + eol)
            for n, line in enumerate(lines, start)
        ]
    return rng.sample(rows, len(rows))
