"""Synthetic edge-case tables, far dirtier than real telemetry.

Values are sampled from small pools so that ties, nulls, half cents and boundary values are common.
Keys are skewed: one user, one session, one transaction and one landing event each account for about
a third of the corresponding rows.
"""

import random
from datetime import timedelta

from playtally.schema import COLUMNS_BY_TYPE, EVENT_COLUMNS, EVENT_TYPES, SHARED_COLUMNS
from tests.helpers import timestamp_at, day

DAYS = (0, 1, 7, 14, 30)
SECONDS = (0, 0, 1, 600, 1800, 1801, 3600, 3601, 5401, 43200, 86399)
INGESTION_LAG_SECONDS = (None, -5, 0, 30, 3600, 3601, 86400, 86401)
LANDING_DAYS = (27, 28, 30)

ATTRIBUTES = {
    "segment_id": ("casual", "whale", "mid-core", "Whale", "", None),
    "ab_test_group": ("control", "control", "treatment", "treatment", "Control", None),
    "country_code": ("US", "DE", "JP", "us", "ZZ", "", None),
    "platform": ("iOS", "Android", "ios", None),
    "device_type": ("mobile", "tablet", None),
    "app_version": ("1.0", "1.1", "", None),
}
VALUES_BY_COLUMN = {
    "install_date": (
        "2026-01-01",
        "2026-01-12",
        "2026-02-30",
        "2026-1-2",
        " 2026-01-03",
        "",
        None,
    ),
    "level_number": (-1, 0, 9, 10, 17, None),
    "level_id": ("world_1_level_9", "world_2_level_10", "World_2_level_17", None),
    "attempt_number": (1, 2, 3, 9, None),
    "transaction_id": ("hot", "hot", "hot", "t1", "t2", "T2", "s3", "", None),
    "product_id": ("coins", "gems", "pass", "Coins", None),
    "local_currency_code": ("USD", "EUR", "JPY", "usd", None),
    "discount_percentage": (0.0, 0.25, 0.5, 1.5, -0.1, None),
    "outcome_after_use": ("level_complete", "level_fail", "still_playing", None),
}
VALUES_BY_SQL_TYPE = {
    "int": (0, 1, 2, 115, -3, 2**31 - 1, None),
    "double": (0.0, 0.285, 0.99, 1.15, 2.675, 19.9999, -4.995, None),
    "boolean": (True, True, False, None),
    "string": ("a", "A", "", 'ü "quoted"\n', "\U0001f3ae", "～", None),
    "array<string>": ([], ["bomb"], ["bomb", None, "bomb", "Bomb"], [None], None),
}
# Deliberately corrupted values for the landing area.
INVALID_RAW_VALUES = {
    "event_id": (None, ""),
    "user_id": (None,),
    "session_id": (None, ""),
    "event_type": (None, "Session_Start", "tutorial "),
    "event_timestamp": (
        None,
        "",
        "2026-02-30T10:00:00Z",
        "2026-02-04 10:00:00",
        "2026-02-05T01:00:00+02:00",
        "1770199200",
    ),
    "ingestion_timestamp": (None, "soon", "2026-02-04T24:00:00Z"),
    "score": (2.9, -2.9, 3e9, 1e300),
}


def _generate_event(rng, index, profiles):
    user_id = "guest" if rng.random() < 1 / 3 else rng.choice(list(profiles))
    event_type = rng.choice(EVENT_TYPES)
    day_number = rng.choice(DAYS)
    event_time = timestamp_at(day_number, rng.choice(SECONDS))
    lag = rng.choice(INGESTION_LAG_SECONDS)
    session_ids = ["endless", "s3", f"{user_id}-{day_number // 2}"]
    row = {
        name: rng.choice(VALUES_BY_COLUMN.get(name, VALUES_BY_SQL_TYPE[sql_type]))
        for name, sql_type in EVENT_COLUMNS.items()
        if name not in SHARED_COLUMNS
        and (name in COLUMNS_BY_TYPE[event_type] or rng.random() < 0.1)
    }
    for name, values in ATTRIBUTES.items():
        row[name] = (
            rng.choice(values) if rng.random() < 0.03 else profiles[user_id][name]
        )
    ingestion_time = None if lag is None else event_time + timedelta(seconds=lag)
    if rng.random() < 0.03:
        event_time = None
    return row | {
        "event_id": f"{rng.getrandbits(24):06x}-{index}",
        "event_type": event_type,
        "event_timestamp": event_time,
        "ingestion_timestamp": (
            timestamp_at(35, 60) if rng.random() < 0.1 else ingestion_time
        ),
        "event_date": event_time and event_time.date(),
        "user_id": user_id,
        "session_id": rng.choices(
            session_ids, [90, 1, 9] if user_id == "guest" else [1, 1, 198]
        )[0],
    }


def _generate_raw_event(rng, event):
    row = {
        name: float(value) if type(value) is int else value
        for name, value in event.items()
    }
    for name in ("event_timestamp", "ingestion_timestamp"):
        row[name] = row[name] and f"{row[name]:%Y-%m-%dT%H:%M:%SZ}"
    for name, invalid_values in INVALID_RAW_VALUES.items():
        if rng.random() < 0.06:
            row[name] = rng.choice(invalid_values)
    if rng.random() < 0.2:
        row["app_version"] = rng.choice(ATTRIBUTES["app_version"])
    return row | {"landing_date": day(rng.choice(LANDING_DAYS))}


def _make_object_listing():
    sizes = {
        f"events/date={day(25)}/a": 1000,
        f"events/date={day(26)}/nested/a": 700,
        f"events/date={day(27)}/_SUCCESS": 0,
        f"events/date={day(29)}/a": 2**40,
        f"events/date={day(30)}/a": 5,
        f"events/date={day(30)}/": 0,
        f"Events/date={day(30)}/a": 7,
        f"old/events/date={day(30)}/a": 7,
        f"events/date={day(40)}": 7,
        "events/date=2026-02-30/a": 7,
        "events/date=2026-2-7/a": 7,
    }
    return [
        {
            "object_key": key,
            "size_bytes": size,
            "last_modified": timestamp_at(34, size % 100),
        }
        for key, size in sizes.items()
    ]


def generate_edge_case_tables(seed=0):
    """Return rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    profiles = {
        user_id: {name: rng.choice(values) for name, values in ATTRIBUTES.items()}
        for user_id in ("guest", "", "Ü", *(f"u{index}" for index in range(60)))
    }
    events = [_generate_event(rng, index, profiles) for index in range(750)]
    landing_events = [
        _generate_raw_event(rng, event)
        for event in rng.choices(events[560:], k=240) + [events[-1]] * 120
    ]
    return {
        "game_events": events[:600],
        "landing_events": landing_events + landing_events[:20],
        "landing_objects": _make_object_listing(),
        "product_catalog": [
            {
                "product_id": key,
                "product_name": key,
                "product_category": "",
                "list_price_usd": usd,
            }
            for key, usd in {
                "coins": 0.99,
                "gems": 4.99,
                "pass": 0.57,
                "unsold": 9.99,
            }.items()
        ],
        "country_currencies": [
            {"country_code": "US", "currency_code": "USD", "fx_rate": 1.0},
            {"country_code": "DE", "currency_code": "EUR", "fx_rate": 0.5},
            {"country_code": "FR", "currency_code": "EUR", "fx_rate": 0.5},
            {"country_code": "JP", "currency_code": "JPY", "fx_rate": 135.1111},
        ],
    }
