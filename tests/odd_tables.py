"""Small tables of edge-case rows. All values, including the corrupted ones, are synthetic test data."""

import math
import random

from shoptrail.schemas import FEATURES
from tests.support import HEADER, make_csv_line

HOT_USER = 7

TIMES = [
    "2019-10-31 23:59:59 UTC",
    "2019-11-01T01:30:00+05:30",
    "2019-12-31T20:00:00-08:00",
    "2019-12-07 09:00:00",
    "2020-02-29T12:00:00Z",
    "2020-03-08 02:30:00 UTC",
    "2020-04-05 09:15:00 UTC",
    "2018-06-03 00:00:00 UTC",
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2019-02-29 10:00:00 UTC",
    "2020-01-01 24:00:00",
    " 2020-01-01 10:00:00",
    "2020-01-01",
]
PRICES = [0.01, 0.1, 0.2, 0.3, 19.99, 50.0, 50.01, 123.4567, 300.0, 300.01, 2999.0]
BAD_PRICES = [None, 0.0, -0.0, -5.0, math.nan, math.inf, -math.inf]
BRANDS = [
    "acme",
    "Acme",
    "acme ",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    'a,"b"',
    "😀",
    "ｚ",
]
BRANDS += ["unknown", "NA", "", None]
CODES = [
    "garden.tools.saw",
    "garden",
    "Garden.x",
    ".hidden",
    "toys.",
    "null",
    "null.x",
    "unknown.y",
    None,
]
EVENT_TYPES = [
    "view",
    "view",
    "cart",
    "purchase",
    "purchase",
    "Purchase",
    "unknown",
    None,
]
USERS = [*range(-2, 40), 63, 64, 2**63 - 1, -(2**63)]


def _events(rng: random.Random, count: int, file_indices: list[int]) -> list[dict]:
    def sample_value(valid_values: list, invalid_values: list) -> object:
        return rng.choice(valid_values if rng.random() < 0.92 else invalid_values)

    events = [
        {
            "event_time": sample_value(TIMES, BAD_TIMES),
            "event_type": rng.choice(EVENT_TYPES),
            "product_id": sample_value([*range(-3, 20), 2**62], [None]),
            "category_id": 2**60 + 1,
            "category_code": rng.choice(CODES),
            "brand": rng.choice(BRANDS + [f"brand{n}" for n in range(40)]),
            "price": sample_value(PRICES, BAD_PRICES),
            "user_id": (
                HOT_USER if rng.random() < 1 / 3 else sample_value(USERS, [None])
            ),
            "user_session": rng.choice(["a", "b", "A", "NA", "", None]),
        }
        for _ in range(count)
    ]
    events += rng.choices(events, k=count // 10)
    file_event_pairs = zip(sorted(rng.choices(file_indices, k=len(events))), events)
    indexed_events = [
        {**event, "event_seq": 3 * i, "file_idx": file_idx}
        for i, (file_idx, event) in enumerate(file_event_pairs)
    ]
    return rng.sample(indexed_events, len(indexed_events))


def _generate_profiles(rng: random.Random) -> list[dict]:
    def generate_profile() -> dict:
        double_columns = [
            "total_spend",
            "avg_price",
            "std_price",
            "min_price",
            "entropy_cat",
            "brand_loyalty",
        ]
        values = {name: round(rng.lognormvariate(0, 1), 4) for name in double_columns}
        values[rng.choice(double_columns)] = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, 0.1765]
        )
        return values | {
            "frequency": rng.choice([None, 1, 1, 2, 5, 9, 12]),
            "last_month": rng.choice([None, 3, 9]),
            "span_months": 1,
            "top_brand": rng.choice(BRANDS),
            "peak_hour": rng.choice([None, *range(24)]),
            "weekend_ratio": 0.1,
            "dominant_bucket": rng.choice([None, "low", "high"]),
        }

    shared_profile = generate_profile()
    user_ids = USERS[5:] + list(range(100, 180))
    return [
        {
            **(shared_profile if rng.random() < 1 / 3 else generate_profile()),
            "user_id": user_id,
        }
        for user_id in user_ids
    ]


def _generate_export_lines() -> list[dict]:
    lines_by_file = {
        ("named", "2020-Jan.csv"): [
            HEADER,
            make_csv_line(),
            "",
            " ",
            make_csv_line(price="1e3"),
            HEADER,
        ],
        ("named", "2019-Nov.csv"): [HEADER],
        ("named", "extra.csv"): [
            HEADER,
            make_csv_line(brand='"a ""b"", c"'),
            make_csv_line(brand='a"b'),
        ],
        ("loose 50%", "b/2019-Oct.csv"): [
            HEADER,
            make_csv_line(user_id=""),
            make_csv_line(user_id=2),
            make_csv_line(user_id=2),
        ],
        ("loose 50%", "b-[1].csv"): ["", HEADER, make_csv_line()],
        ("loose 50%", "_é.csv"): [
            f"{HEADER},note",
            f"{make_csv_line()},x",
            f"{make_csv_line()},x,y",
        ],
        ("loose 50%", "Z.csv"): [f"{HEADER},price", make_csv_line()],
        ("loose 50%", "2019-Oct.CSV"): [HEADER, make_csv_line()],
        ("nested", "2019-Oct.csv/part-00000.csv"): [HEADER, make_csv_line()],
        ("nested", "b.csv/part-00000.txt"): [HEADER, make_csv_line()],
        ("nested", "export 10:30.csv"): [HEADER, make_csv_line(brand='a""b')],
        ("007", "notes.txt"): ["nothing here"],
    }
    records = [
        {"folder": folder, "path": path, "line": line}
        for (folder, path), lines in lines_by_file.items()
        for line in lines
    ]
    return [{**record, "line_id": 10 * i} for i, record in enumerate(records)][::-1]


def build() -> dict[str, list[dict]]:
    """Return the tables keyed by name. One user has a third of the events, and a third of the profiles are identical."""
    rng = random.Random(1)
    labels = [
        {"user_id": user_id, "segment": rng.choice([0, 0, 0, 1, 1, 3, None, -1, 5])}
        for user_id in range(160)
    ]
    labels += [{"user_id": 170, "segment": 4}, *rng.choices(labels, k=20)]
    centroids = [
        {feature: round(rng.gauss(0, 1), 1) for feature in FEATURES} for _ in range(3)
    ]
    centroids += [centroids[0], dict.fromkeys(FEATURES, 99.0)]
    null_price_events = [
        {**event, "price": None, "event_seq": -event["event_seq"] - 1}
        for event in _events(rng, 5, [3])
    ]
    return {
        "shop_events": _events(rng, 900, [0, 1, 3, 6]),
        "resent_events": _events(rng, 60, [1, 2]) + null_price_events,
        "export_lines": _generate_export_lines(),
        "resent_lines": [
            line for line in _generate_export_lines() if line["folder"] == "named"
        ],
        "stored_profiles": _generate_profiles(rng),
        "segment_labels": labels,
        "start_centres": [
            {**centroid, "centre_id": centre_id}
            for centre_id, centroid in zip([40, -1, 2**40, 8, 9], centroids)
        ],
    }
