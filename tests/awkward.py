"""Small input tables sampled from low-cardinality values to cover ties, boundary values, nulls and duplicates.

All data is synthetic, including the malformed response bodies.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.documents import (
    make_arrival,
    block,
    make_arrivals_body,
    make_forecast_body,
    page,
    search,
)
from tests.support import march_time

NAMES = [
    "Aldo",
    "Aldo",
    "aldo",
    "Brê ~*+",
    "Ёлка",
    "Dun, O'Hay",
    "Esk",
    "Fell",
    "Gard",
    "Holm",
]
CODES = ["AAAA", "BBBB", "CCCC", "DDDD", "EEEE", "FFFF", "aaaa"]
POSITIONS = [
    (0, 0),
    (0, 0),
    (0, 0.2),
    (0.1, 0.1),
    (0, 0.44),
    (0, 0.8),
    (-0.5, -0.000001),
    (0, 179.9),
    (0, -179.9),
    (0, 180),
    (89.9, 0),
    (89.9, 180),
    (90, 45),
    (95, 0),
    (None, 3),
    (3, None),
]
BROKEN_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"list": [{"dt',
    "[]",
    "{} trailing",
    '{"message": "quota"}',
    '{"items": 3}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    city_ids = [*range(1, len(POSITIONS)), 2**40]

    def generate_time() -> str:
        time_of_day = choice(
            [
                "00:00",
                "01:30",
                "02:30",
                "07:59",
                "08:00",
                "10:30",
                "10:31",
                "20:00",
                "23:30",
            ]
        )
        return f"{choice([28, 29, 30])} {time_of_day}"

    def generate_responses(keys: list, make_body, count: int) -> list[tuple]:
        rows = []
        for response_id in range(1, count + 1):
            fetched_at = march_time(
                f"{choice([27, 28, 29])} {choice(['00:00', '09:00', '23:40'])}"
            ) + timedelta(minutes=choice([0, 0, 10, 21]))
            status = choice([200] * 9 + [204, 429, 429, 502, None])
            rows.append(
                (
                    response_id,
                    choice(keys),
                    fetched_at,
                    status,
                    choice(BROKEN_BODIES) if rng.random() < 0.15 else make_body(),
                )
            )
        return rows + rng.sample(rows, count // 5)

    def generate_forecast_block():
        time = f"{choice([28, 29, 30])} {choice(['00:00', '03:00', '09:00', '12:00', '10:00'])}"
        invalid_fields = [
            {"wind": None},
            {"weather": []},
            {"pop": "0.3"},
            {"pop": True},
            {"dt_txt": "2025-02-30 09:00:00"},
        ]
        outlook = choice(["mist", "rain", None, "x" * 255, "x" * 256])
        return {
            **block(
                time,
                choice([4.5, 5, -0.1, None]),
                choice([0, 0.49, 0.5, 1, None]),
                outlook,
            ),
            **choice([{}] * 20 + invalid_fields),
        }

    def generate_arrival():
        invalid_fields = [
            {"departure": None},
            {"departure": {"airport": {}}},
            {"arrival": {}},
            {"number": 12},
        ]
        details = {
            "status": choice(["Expected", "Expected", "Cancelled", "cancelled", None]),
            "isCargo": choice([True, False, False, "true"]),
            "isCodeshare": choice([True, False, 1]),
            "airline": choice([{"name": "Temiro Air"}, {"name": "Velo Wings"}, None]),
        }
        flight_number = choice(
            ["XX 1", "XX 1", "XX 2", "xx 1", "", "\U0001d4b3 1", "￦ 1", None, "X" * 26]
        )
        return {
            **make_arrival(
                flight_number,
                generate_time(),
                choice([*CODES, None, "TOOLONG"]),
                **details,
            ),
            **choice([{}] * 15 + invalid_fields),
        }

    weather = []
    for city_id in [*city_ids[:9], 999]:
        times = [
            march_time("27 18:00") + timedelta(hours=3 * step)
            for step in range(40)
            if rng.random() < 0.75
        ]
        for time in [
            *times,
            march_time("28 10:00"),
            march_time("29 23:59:30"),
            march_time("02 12:00"),
        ]:
            outlook = choice(["Rain", "rain ", " mist", "Clear", "", "  ", None])
            measurements = (
                choice([1.5, -3.25, 12.3, None]),
                choice([0.5, None]),
                choice([2.0, 7.7, None]),
                choice([0.0, 0.49, 0.5, 0.9, None]),
            )
            weather.append(
                (3 * len(weather) + 1, city_id, time, outlook, *measurements)
            )

    flights = []
    for flight_id in range(2, 1600, 2):
        time = march_time(generate_time()) - timedelta(
            days=choice([0, 0, 0, 7, 14, 21, 28, 35]), seconds=choice([0, 0, 0, 1])
        )
        flight_number, origin = choice(
            ["XX 1", "XX 2", "xx 1", "", None, None]
        ), choice([*CODES, "N/D", "", None])
        flights.append(
            (
                flight_id,
                flight_number,
                origin,
                choice([time] * 20 + [None]),
                choice([*CODES, *CODES[:1] * 6, None]),
                choice(NAMES),
            )
        )

    pages = []
    for page_id in range(1, 41):
        html = page(
            country=choice(["Veloria", "Veloria", "V" * 101]),
            geo=choice(["1.0000005; -2.0000005", "1000; 2", "1; east"]),
            figure=choice(["1,015,000", "1,234<sup>[2]</sup>", "9" * 20]),
        )
        name = choice(
            [*NAMES[:4], "Newby", "Newby", " Newby", "Oster", "Pell", "N" * 101]
        )
        pages.append(
            (
                page_id,
                name,
                None,
                march_time(f"{choice([27, 28, 29])} 06:00"),
                choice([html] * 6 + ["", None]),
            )
        )
    pages.append(
        (41, "Quay", None, march_time("27 06:00"), page(geo="1.0000005; -2.0000005"))
    )

    def to_decimal(value):
        return None if value is None else Decimal(str(value))

    time_zones = [
        "Europe/Paris",
        "America/St_Johns",
        "Asia/Kathmandu",
        "Local/Unknown",
        "+01:00",
        None,
    ]
    population_sizes = [
        Decimal("0.00"),
        Decimal("0.25"),
        Decimal("1.50"),
        Decimal("15.05"),
        None,
    ]
    years = [2015, 2022, 2024, 2026, None]
    population = [
        (
            5 * n,
            choice([*city_ids[:6], 999, None]),
            choice(population_sizes),
            choice(years),
        )
        for n in range(60)
    ]
    population += [(301, 9, Decimal("1.50"), 2015), (302, 9, Decimal("15.05"), 2022)]
    return {
        "city": [
            (
                city_id,
                NAMES[index % len(NAMES)],
                choice(["Veloria", "VELORIA", "Not found", None]),
                *map(to_decimal, coordinates),
            )
            for index, (city_id, coordinates) in enumerate(zip(city_ids, POSITIONS))
        ],
        "population": population,
        "airports": [
            ("AAAA", 1),
            ("BBBB", 1),
            ("CCCC", 2),
            ("DDDD", 4),
            ("EEEE", None),
            ("FFFF", 999),
            ("GGGG", 8),
        ],
        "weather": weather,
        "flight": flights,
        "city_pages": pages + pages[:5],
        "forecast_responses": generate_responses(
            [1, 1, 2, 4, 999],
            lambda: make_forecast_body(
                *(generate_forecast_block() for _ in range(8)), None, 3
            ),
            60,
        ),
        "airport_responses": generate_responses(
            [*city_ids, 999],
            lambda: search(
                *rng.sample([*CODES, "", None, 7, "FIVES"], choice([0, 1, 2]))
            ),
            50,
        ),
        "arrival_responses": generate_responses(
            [*CODES, "AAAA", "AAAA", "FIVES"],
            lambda: make_arrivals_body(*(generate_arrival() for _ in range(8)), None),
            120,
        ),
        "city_list": [
            (name,)
            for name in [
                *NAMES,
                "Newby",
                "Nowhere",
                " Aldo",
                "bre ~*+",
                " Newby",
                "NEWBY",
                "",
                None,
            ]
        ],
        "city_removals": [
            (1, march_time("27 01:00")),
            (1, march_time("27 01:00")),
            (8, None),
            (999, None),
        ],
        "airport_catalogue": [
            (
                code,
                "Field",
                *(
                    None if value is None else float(value)
                    for value in choice(POSITIONS)
                ),
                choice(time_zones),
            )
            for code in [*CODES, *CODES, "", None, *(f"Z{n:03}" for n in range(30))]
        ],
        "fleet_reports": [
            (
                3 * n,
                choice([1, 2, 12, 999]),
                march_time("30 00:00").date() - timedelta(rng.randrange(45)),
                choice([20] * 9 + [0, -1, None]),
                choice([0, 30, 45, 60, 90, 2**31 - 1, -5, None]),
                choice([10, None]),
            )
            for n in range(300)
        ],
    }
