"""Small, synthetic versions of the stored tables for edge-case testing.

Airports, times and delays have low cardinality, so ties are common. One airport, one aircraft
and one trip are hot keys. Dates span a daylight saving transition and month and quarter
boundaries, and nullable columns often contain nulls.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flightlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
AIRPORTS = (
    ["HUB"] * 8
    + ["AAA", "BBB", "CCC"] * 2
    + ["aaa", " BBB", "A/B", "Ż𝔸", "error", "1:"]
)
CARRIERS = ["C0"] * 8 + [f"C{number}" for number in range(1, 12)] + ["c0", ""]
VALID_TIMES = [
    "0000",
    "0600",
    "0645",
    "0700",
    "0900",
    "1159",
    "1200",
    "1300",
    "1401",
    "2359",
    "2400",
]
INVALID_TIMES = ["930", "2401", "1260", "TBD", "", "0930\n", "１２００"]
DATES = [
    *(date(2024, 3, 8) + timedelta(days) for days in range(6)),
    *(date(2024, 3, 30) + timedelta(days) for days in range(5)),
    date(2023, 3, 8),
    date(2024, 6, 5),
]
DELAYS = [0.0] * 5 + [-5.0, 5.0, 15.0, 16.0, 200.0]


def _random_choice_or_null(rng: random.Random, values: list):
    return None if rng.random() < 0.04 else rng.choice(values)


def _random_timestamp(rng: random.Random, day: date | None) -> datetime:
    midnight = datetime.combine(day or DATES[0], datetime.min.time(), timezone.utc)
    return midnight + timedelta(
        hours=rng.choice([0, 1, 23, 54, 60, 900]), seconds=rng.randrange(2)
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _random_flight(rng: random.Random, flight_id: int) -> tuple:
    flight_date = _random_choice_or_null(rng, DATES)
    is_cancelled = rng.random() < 0.08
    dep_delay, leg_delay, arr_delay = (
        None if is_cancelled else _random_choice_or_null(rng, DELAYS) for _ in "123"
    )
    return (
        flight_id,
        flight_date,
        _random_choice_or_null(rng, ["UNKNOWN", "UNKNOWN", "T1", "T2", ""]),
        _random_choice_or_null(rng, CARRIERS),
        _random_choice_or_null(rng, ["1", "2"]),
        _random_choice_or_null(rng, AIRPORTS),
        _random_choice_or_null(rng, AIRPORTS),
        _random_choice_or_null(rng, VALID_TIMES * 6 + INVALID_TIMES),
        dep_delay,
        _random_choice_or_null(rng, [-10, 0, 15, 45, 60, 75, 120, 1500]),
        leg_delay,
        arr_delay,
        rng.choice([None, "remark"]),
        _random_timestamp(rng, flight_date),
    )


def _random_raw_line(rng: random.Random) -> str:
    if rng.random() < 0.06:
        header = "Date,,Carrier,,Origin,,Dest,,Time,,DepDelay,,LegDelay,ArrDelay"
        return rng.choice(
            ["", " \t ", "junk", '"', ",,,,,,,,,,,,,", ",,,,,,,x", header]
        )

    def random_delay() -> str:
        valid_delays = ["0", "0.00", "-0.00", "+0", "7", "-5.50", ".25", "1e1"]
        return rng.choice(
            valid_delays * 6
            + ["", "NA", "NaN", "Infinity", "7d", "0x10", "1e999", "- 1"]
        )

    dates = [str(day) for day in DATES] * 3 + [
        "2024-02-30",
        "2024-3-8",
        "2024-03-08x",
        "",
    ]
    fields = [rng.choice(dates), "T1", rng.choice(CARRIERS), "1"]
    for _ in ("origin", "dest"):
        fields += [
            rng.choice([*AIRPORTS, "", "\x0bAAA", "A\tB"]),
            rng.choice(["Town", "a, b"]),
        ]
    fields += [
        rng.choice(VALID_TIMES * 4 + INVALID_TIMES[:5]),
        "0",
        random_delay(),
        "60",
        random_delay(),
        random_delay(),
        "x,y",
    ]
    unquoted_formats = ["{}"] * 6 + [" {} ", "\t{}"]
    quoted_formats = ['"{}"', ' "{}"\t', '" {} "']
    line = ",".join(
        rng.choice(
            quoted_formats if "," in field else unquoted_formats + quoted_formats
        ).format(field)
        for field in fields[: rng.choice([14, 15])]
    )
    return line[: rng.randrange(len(line))] if rng.random() < 0.1 else line


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    airport_codes = ["HUB", "AAA", "OLD"]
    requests = [
        (
            i,
            _random_timestamp(rng, None),
            *(_random_choice_or_null(rng, AIRPORTS) for _ in "xyz"),
            _random_choice_or_null(rng, DATES),
        )
        for i in range(300)
    ]
    requests += [
        (i, _random_timestamp(rng, None), "HUB", "HUB", "AAA", DATES[0])
        for i in range(300, 450)
    ]
    count_lines = [
        "HUB\t7",
        "HUB\t9999999999",
        "HUB\t12345678901",
        "AAA\t007",
        "OLD\t0",
        '"AAA" \t2',
    ]
    count_lines += [
        "",
        "\t3",
        "AAA",
        "AAA\t",
        "AAA\t1\t2",
        "AAA\t-1",
        "AAA\t 1",
        "AAA\t١",
        "error\t4",
    ]
    return {
        "flights": _add_duplicates(rng, [_random_flight(rng, i) for i in range(1500)]),
        "flight_lines": [
            *((i, f"file{i % 3}.csv", _random_raw_line(rng)) for i in range(1500)),
            (1500, "blank.csv", " "),
        ],
        "saved_count_lines": [
            (i, "counts.txt", rng.choice(count_lines)) for i in range(60)
        ],
        "flight_corrections": _add_duplicates(
            rng,
            [
                (i, rng.randrange(1440, 1510), _random_timestamp(rng, None))
                + tuple(_random_choice_or_null(rng, DELAYS) for _ in "123")
                for i in range(300)
            ],
        ),
        "trip_requests": _add_duplicates(rng, requests),
        "origin_carrier_store": [
            (*key, rng.choice([None, 3]))
            for key in product(airport_codes, ["C0", "C9", "ZZ"])
        ],
        "origin_destination_store": [
            (*key, rng.choice([None, 3]))
            for key in product(airport_codes, airport_codes)
        ],
        "route_carrier_store": [
            (*key, rng.choice([None, 0.0, 5.0]))
            for key in product(airport_codes, airport_codes, CARRIERS[7:])
        ],
        "itinerary_store": [
            (
                f"{origin}/{stopover}/{dest}/{day}",
                origin,
                day,
                "0100",
                stopover,
                None,
                rng.choice([None, "1300"]),
                dest,
                -99.0,
            )
            for origin, stopover, dest, day in product(
                airport_codes, airport_codes, airport_codes, DATES[:3]
            )
        ],
        "airports": [
            ("HUB", "Hubton", "R1"),
            ("AAA", None, None),
            ("BBB", "Beeton", "R1"),
            ("OLD", "Oldtown", "R2"),
        ],
        "carriers": [("C0", "First Air"), ("C1", None), ("ZZ", "Gone Air")],
    }


def write_table(output_dir: Path, name: str, rows: list[tuple] | list[dict]) -> None:
    """Write ``rows`` to ``output_dir`` as a Parquet file using the named table's schema."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, empty: bool = False
) -> None:
    """Write all edge-case tables to ``output_dir``, with no rows if ``empty`` is true."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        write_table(output_dir, name, [] if empty else rows)
