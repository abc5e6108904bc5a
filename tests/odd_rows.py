"""Extend the sample tables with synthetic edge cases: nulls, duplicates, a skewed key and unusual values."""

import json
import random
from datetime import date
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.schemas import INPUT_TABLES, RAW_FIELDS

TEXTS = [
    "",
    " ",
    "\t",
    "N/A",
    " NaN ",
    "n\\a",
    "--",
    "(none)",
    "unknown",
    "Unknown\n",
    "unknown_product",
    "not  available",
    "+",
    "&amp;amp;amp;",
    "a&amp;b",
    "''",
    "KIDO'S-TEK",
    "12",
    "5kg",
    "pack of 3",
    "set 2 ml 4",
    "5kgأرز",
    "أرز ٥ كجم",
    'say "hi",\nok',
    "café 🔥",
    "\U0001f525",
    "\uff5e",
    "hair  oil",
    "Shop > Toys",
    "long " * 700 + "rice 3 kg",
]
PRICES = [
    "0",
    "-5",
    "+7.",
    ".5",
    "1e3",
    "1e999",
    " 12\t",
    "1,299",
    "nan",
    "Infinity",
    "1d",
    "0x10",
    "١٢",
    "EGP 40",
    "",
]
DISCOUNTS = [
    "100%",
    "100.0%",
    "150%",
    "12.5%",
    "-10%",
    "5 POUNDS",
    "وفر 40 جنيه",
    "10% or 5 EGP",
    "Sale",
    "7",
]
AVAILABILITY_VALUES = [
    "Unavailable",
    "In Stock",
    " T\t",
    "n",
    "-1",
    "1.0",
    "12",
    "99999999999",
    "متوفر",
    "غير متوفر",
]
TIMES = [
    "2026-10-29 20:59:59",
    "2026-10-29 21:00:00",
    "2026-04-23 22:00:00",
    "2024-02-29",
    "2026-02-29",
    "2026-12-31 22:00:00",
    "2026-12-01T10:00:00.999999Z",
    "2026-12-01 10:00:00.1234567",
    "2026-12-01 10:00:00-05:30",
    " 2026-12-01 10:00:00 ",
    "2026-12-01 24:00:00",
    "2026-12-01 10:00:60",
    "2026-12-01 10:00",
    "2027-01-04 00:00:00",
    "2027-01-04 00:00:01",
    "0000-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "12026-01-01 00:00:00",
    "01/12/2026",
    "1969-12-31 21:59:59.5",
]
RAW_VALUES = dict.fromkeys(RAW_FIELDS, TEXTS) | {
    "product_current_price": PRICES,
    "product_old_price": PRICES,
    "product_discount": DISCOUNTS,
    "product_availability": AVAILABILITY_VALUES,
    "product_weight": [
        "2 x 500 ml",
        "1.5L",
        "3",
        "kg",
        "5 none",
        "2 OZ",
        "1.2.3 g",
        *TEXTS,
    ],
    "product_image_url": [
        "https://img.example/PlaceHolder.png",
        "unknown",
        "Unknown",
        "N/A",
        "n/a",
        "",
    ],
    "scraping_time": TIMES,
}
STAGED_VALUES = {
    "string": [
        *TEXTS,
        "missing_url",
        "MISSING_URL",
        "HTTP://shop.example",
        "AM",
        "Friday",
        "Gram",
    ],
    "double": [0.0, -1.0, 0.005, 250.0],
    "int": [-1, 0, 1, 2, 60, 120000],
    "bigint": [-5, 0, 2026011, 20260230, 20260301, 20991231],
    "boolean": [True, False],
    "date": [date(2026, 3, 1), date(2027, 1, 5), date(2099, 12, 31)],
}
PAYLOADS = [
    "",
    " ",
    "{}",
    " {} ",
    "[]",
    "[{}]",
    "null",
    "7",
    '"text"',
    "{} {}",
    "{},{}",
    "{'title': 'a'}",
    '{"title": "cu',
]
REPLIES = [
    "",
    "[]",
    "{}",
    "7",
    "null",
    "Sure! []",
    "[] Done.",
    '[{"input_key": "cut',
    '```json\n{"input_key": "lone"}\n```',
    '{"z": [{"input_key": "a", "predicted_value": "b"}], "a": [{"input_key": "c"}]}',
    '{"n": 1, "a": [{"input_key": "c"}]}',
    '[1, null, [], {"input_key": null}, {"input_key": "", "predicted_value": "\\u0623\\n"}, {"Input_Key": "x"}]',
]
HEADER = "title,product_current_price,product_old_price,product_discount,product_availability,product_seller"
CSV_TEXTS = [
    "",
    "\n\n",
    "\ufeff",
    HEADER,
    f'{HEADER},title\r\n\r\n"a\r\n""b""",1,2,,,,x\r\n""\r\n,\r\n a ,1,2,3,4,5,6,7',
]


def write_with_edge_case_rows(source_dir: str, output_dir: Path, seed: int = 7) -> None:
    """Write each input table to ``output_dir`` as a directory of two files: original rows and edge-case rows."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_rows = _generate_edge_case_rows(
            name, table.to_pylist(), random.Random(seed)
        )
        if (id_column := table.column_names[0]).endswith("_id"):
            edge_case_rows = [
                row | {id_column: 1_000_000 + index}
                for index, row in enumerate(edge_case_rows)
            ]
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(table, output_dir / f"{name}.parquet" / "plain.parquet")
        pq.write_table(
            pa.Table.from_pylist(edge_case_rows, table.schema),
            output_dir / f"{name}.parquet" / "odd.parquet",
        )


def _generate_edge_case_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    def mutate_row(row: dict, values: dict[str, list], probability: float) -> dict:
        columns = [column for column in values if rng.random() < probability]
        return row | {
            column: None if rng.random() < 0.25 else rng.choice(values[column])
            for column in columns
        }

    def sample_and_mutate(
        count: int, values: dict[str, list], probability: float
    ) -> list[dict]:
        return [
            mutate_row(row, values, probability) for row in rng.choices(rows, k=count)
        ]

    match table_name:
        case "raw_listings":
            unknown_seller_rows = [
                row | {"seller": rng.choice(["", " ", "N/A", "a/b=c%20"])}
                for row in rng.sample(rows, 12)
            ]
            return [
                *sample_and_mutate(900, RAW_VALUES, 0.35),
                *unknown_seller_rows,
                *[rows[0]] * 800,
                rows[1] | dict.fromkeys(RAW_FIELDS),
            ]
        case "staged_listings":
            values = {
                column: STAGED_VALUES[dtype]
                for column, dtype in INPUT_TABLES[table_name].items()
            }
            non_finite_rows = sample_and_mutate(
                9,
                dict.fromkeys(
                    ("product_current_price", "product_old_price"), [nan, inf]
                ),
                0.7,
            )
            return [
                *sample_and_mutate(500, values, 0.08),
                *non_finite_rows,
                *[rows[0]] * 400,
                dict.fromkeys(values),
            ]
        case "listing_messages":
            complete_messages = [
                row
                for row in rows
                if (row["payload"] or "").startswith("{")
                and row["payload"].endswith("}")
            ]
            mutated_messages = [
                row
                | {
                    "payload": json.dumps(
                        mutate_row(json.loads(row["payload"]), RAW_VALUES, 0.2)
                    )
                }
                for row in rng.choices(complete_messages, k=200)
            ]
            return [
                *mutated_messages,
                *sample_and_mutate(
                    80, {"message_key": ["", " ", "Stranger"], "payload": PAYLOADS}, 0.5
                ),
            ]
        case "prediction_cache":
            rekeyed_rows = [
                row | {"input_key": rng.choice(TEXTS)}
                for row in rng.choices(rows, k=60)
            ]
            return [
                *rekeyed_rows,
                *sample_and_mutate(40, {"predicted_value": TEXTS}, 0.8),
                rows[0] | {"target_column": "product_color"},
            ]
        case "model_calls":
            return [
                rng.choice(rows) | {"response_text": response} for response in REPLIES
            ]
        case "taxonomy_terms":
            return sample_and_mutate(
                100, {"target_value": ["", "N/A", "aaa", "zzz"]}, 0.7
            )
        case "seller_files":
            return [rng.choice(rows) | {"csv_text": text} for text in CSV_TEXTS] + rows
    return []
