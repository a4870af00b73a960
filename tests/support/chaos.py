"""Generate synthetic fuzz-test messages for every topic, including deliberately malformed ones.

IDs are drawn from small pools and timestamps from a few offsets around the jobs' thresholds, so that ties,
duplicates and exact boundary values occur frequently.
"""

import json
from collections.abc import Iterator
from random import Random

from tallyhouse.sources.messages import (
    AGE_FEED,
    APP_LOG,
    CHANGE_CAPTURE,
    CODE_FEED,
    NAME_FEED,
    PROFILE_CHANGELOG,
    ROUTING_RULES,
    Topic,
)
from tests.support.shop import (
    DAY_SECONDS,
    DAY_MS,
    BASE_MIDNIGHT_SECONDS,
    BASE_MIDNIGHT_MS,
    Message,
)

_TEXTS = [
    "plain",
    "",
    " padded ",
    'say "hi"\\',
    "two\nlines\t",
    "Ünï 茶 🫖",
    "a|b",
    "Zed",
]
_AMOUNTS = [
    "12.50",
    "12.50",
    "25.00",
    "3",
    "0.005",
    "-4.445",
    "99999999999999.99",
    "1e3",
    " 7",
    "n/a",
]
_COUNTS = [1, 1, 2, 3, "4", -1, "007", "2.0", "many", 2**31]
_TIMESTAMPS = [
    "2025-03-01 10:00:00",
    "2025-03-09 02:30:00.5",
    "2025-02-30 10:00:00",
    "2025-03-01",
    "2025-03-01 25:00:00",
]
_USER_IDS = [1, 1, 2, 3, "4", 5, 6, 10, 2**40]
_SKU_IDS = [1, 1, 2, 3, 4, 5, 10, 11]
_MALFORMED_VALUES = [None, 7, "text", "", [], [1], {}, True]
_ROWS_PER_TABLE = 12


def _build_code_pool(*valid_codes: str) -> list[str]:
    return [*valid_codes * 6, "9999", f"{valid_codes[0]} ", "2402"]


_FIELD_POOLS_BY_TABLE = {
    "cart_info": {
        "user_id": _USER_IDS,
        "sku_id": _SKU_IDS,
        "sku_num": _COUNTS,
        "source_type": _build_code_pool("2401"),
    },
    "order_info": {
        "user_id": _USER_IDS,
        "province_id": [1, 2],
        "order_status": [
            "1001",
            "1002",
            "1003",
            "1003",
            "1004",
            "1005",
            "1005",
            "1006",
        ],
        "total_amount": _AMOUNTS,
        "operate_time": _TIMESTAMPS,
    },
    "order_detail": {
        "sku_id": _SKU_IDS,
        "sku_name": _TEXTS,
        "order_price": _AMOUNTS,
        "sku_num": _COUNTS,
        "create_time": _TIMESTAMPS,
        "source_type": _build_code_pool("2401"),
        "split_total_amount": _AMOUNTS,
    },
    "order_detail_activity": {"activity_id": [1, 2], "activity_rule_id": [1, 2, 3]},
    "order_detail_coupon": {"coupon_id": [1, 2]},
    "payment_info": {
        "user_id": _USER_IDS,
        "payment_type": _build_code_pool("1101"),
        "payment_status": ["1601", "1602", "1602", "1602"],
        "total_amount": _AMOUNTS,
        "callback_time": _TIMESTAMPS,
    },
    "order_refund_info": {
        "user_id": _USER_IDS,
        "sku_id": [1, 2],
        "refund_type": _build_code_pool("1501"),
        "refund_reason_type": _build_code_pool("1301"),
        "refund_reason_txt": _TEXTS,
        "refund_amount": _AMOUNTS,
        "create_time": _TIMESTAMPS,
    },
    "refund_payment": {
        "sku_id": [1, 2],
        "payment_type": _build_code_pool("1101"),
        "callback_time": _TIMESTAMPS,
    },
    "coupon_use": {
        "coupon_id": [1, 1, 2],
        "user_id": _USER_IDS,
        "coupon_status": ["1401", "1402"],
        "get_time": _TIMESTAMPS,
        "using_time": _TIMESTAMPS,
        "used_time": [None, None, *_TIMESTAMPS],
    },
    "favor_info": {
        "user_id": _USER_IDS,
        "sku_id": _SKU_IDS,
        "create_time": _TIMESTAMPS,
    },
    "comment_info": {
        "user_id": _USER_IDS,
        "sku_id": _SKU_IDS,
        "appraise": _build_code_pool("1201", "1203"),
        "create_time": _TIMESTAMPS,
    },
    "user_info": {
        "nick_name": ["ann", "Ann"],
        "email": ["a@example.com"],
        "user_level": [1, 2],
        "create_time": _TIMESTAMPS,
    },
    "sku_info": {
        "sku_name": _TEXTS,
        "price": _AMOUNTS,
        "tm_id": [1, 2, 3],
        "category_id": [1, 2, 3, 4, 99],
    },
    "base_trademark": {"tm_name": _TEXTS},
    "base_category": {"name": _TEXTS, "Name": _TEXTS, "parent_id": list(range(1, 9))},
    "base_dic": {"dic_code": ["2401", "1101"], "dic_name": _TEXTS},
}
_ORDER_TABLES = [
    name
    for name in _FIELD_POOLS_BY_TABLE
    if name.startswith(("order", "payment", "refund"))
]
_OTHER_TABLES = [name for name in _FIELD_POOLS_BY_TABLE if name not in _ORDER_TABLES]


def generate_fuzz_messages(seed: int) -> list[Message]:
    """Generate a few thousand messages spanning nine days, sorted by arrival time."""
    random = Random(seed)
    messages = [
        message
        for generate in (
            _generate_log_messages,
            _generate_cdc_messages,
            _generate_routing_rule_messages,
            _generate_feed_messages,
        )
        for message in generate(random)
    ]
    duplicates = [
        message._replace(
            arrived_ms=message.arrived_ms + random.choice([0, 900, 2 * DAY_MS])
        )
        for message in random.sample(messages, len(messages) // 15)
    ]
    return sorted(messages + duplicates, key=lambda message: message.arrived_ms)


def _sample_fields(random: Random, pools: dict[str, list]) -> dict:
    """Sample a value from each field's pool, occasionally nulling or omitting the field."""
    sampled = {
        name: random.choice(pool) if random.random() > 0.05 else None
        for name, pool in pools.items()
    }
    return {name: value for name, value in sampled.items() if random.random() > 0.03}


def _sent(
    random: Random, topic: Topic, arrived_ms: int, body: dict, key: str | None = None
) -> Message:
    if random.random() < 0.06:
        body = body | {
            random.choice(list(body) or ["extra"]): random.choice(_MALFORMED_VALUES)
        }
    payload = json.dumps(body, ensure_ascii=random.random() < 0.3)
    if random.random() < 0.04:
        payload = random.choice(
            [
                None,
                "",
                "null",
                "42",
                "words",
                f"[{payload}]",
                payload[:-3],
                f"{payload} x",
                f"{payload},{payload}",
            ]
        )
    return Message(topic, arrived_ms, payload, key)


def _generate_log_messages(random: Random) -> Iterator[Message]:
    item_pools = {
        "item_type": ["sku_id", "sku_id", "keyword"],
        "item": [*_SKU_IDS, " Tea\tÖL  tea", ""],
    }
    page_pools = {
        "page_id": ["home", "product"],
        "last_page_id": ["", "home", "home", "home"],
        "during_time": _COUNTS,
    }
    for _ in range(150):
        ts = (
            BASE_MIDNIGHT_MS
            + random.randrange(9) * DAY_MS
            + random.choice([-6000, 0, 118_000, 599_000, 40_000_000])
        )
        mid = random.choice(
            ["0000000000", "hot", "hot", "", 1, *(f"d{index}" for index in range(12))]
        )
        common_pools = {
            "mid": [mid],
            "uid": [random.choice(_USER_IDS)],
            "is_new": ["1", "0", 1],
            "channel": ["web", "store"],
        }
        for _ in range(random.randint(1, 9)):
            ts += random.choice(
                [0, 0, 1, 1000, 2000, 4999, 5000, 5001, 1_800_000, 1_800_001]
            )
            optional_sections = {
                "page": (
                    0.85,
                    _sample_fields(
                        random,
                        page_pools | (item_pools if random.random() < 0.7 else {}),
                    ),
                ),
                "start": (
                    0.1,
                    _sample_fields(
                        random, {"entry": ["icon"], "loading_time": _COUNTS}
                    ),
                ),
                "err": (
                    0.15,
                    _sample_fields(random, {"error_code": [10, 9, "E"], "msg": _TEXTS}),
                ),
                "displays": (
                    0.4,
                    [
                        _sample_fields(
                            random,
                            item_pools | {"display_type": ["ad"], "pos_id": [1, 2]},
                        )
                        for _ in "ab"
                    ],
                ),
                "actions": (
                    0.3,
                    [
                        _sample_fields(
                            random,
                            item_pools | {"action_id": ["add"], "ts": [ts + 1, "soon"]},
                        ),
                        None,
                    ],
                ),
                "extra": (0.05, {"start": 1}),
            }
            body = {
                "common": _sample_fields(random, common_pools | {"version": ["1.0"]}),
                "ts": random.choice([ts, ts, str(ts)]),
            }
            body |= {
                name: value
                for name, (probability, value) in optional_sections.items()
                if random.random() < probability
            }
            yield _sent(
                random,
                APP_LOG,
                ts + random.choice([0, 0, 0, 300, 3000, 5000, 5001, -2500, DAY_MS]),
                body,
            )


def _generate_cdc_message(
    random: Random,
    table: str,
    ts: int,
    change_types: list[str],
    id_pools: dict[str, list],
) -> Message:
    change_type = random.choice(
        change_types * 6 + ["delete", "bootstrap-insert", "bootstrap-start"]
    )
    body = {
        "database": random.choice(["shop"] * 30 + ["SHOP"]),
        "table": table,
        "type": change_type,
        "ts": ts,
    }
    body["data"] = _sample_fields(random, id_pools | _FIELD_POOLS_BY_TABLE[table])
    if change_type == "update":
        body["old"] = {
            name: value
            for name, value in _sample_fields(
                random, _FIELD_POOLS_BY_TABLE[table]
            ).items()
            if random.random() < 0.8
        }
    return _sent(
        random,
        CHANGE_CAPTURE,
        (ts + random.choice([0, 0, 0, 1, 4000, 3 * DAY_SECONDS])) * 1000,
        body,
    )


def _generate_cdc_messages(random: Random) -> Iterator[Message]:
    for order_id in range(50):
        order_ts = (
            BASE_MIDNIGHT_SECONDS
            + random.randrange(9) * DAY_SECONDS
            + random.choice([-1800, 0, 27_000])
        )
        detail_ids = [10 * order_id, 10 * order_id + 1, 10 * order_id + 2]
        for table in random.choices(
            _ORDER_TABLES + ["order_info", "order_detail"], k=random.randint(1, 30)
        ):
            id_pools = {
                "id": [order_id] if table == "order_info" else detail_ids,
                "order_id": [order_id],
                "order_detail_id": detail_ids,
            }
            change_types = [
                "insert",
                (
                    "update"
                    if table in ("order_info", "payment_info", "refund_payment")
                    else "insert"
                ),
            ]
            ts = order_ts + random.choice([0, 0, 0, 600, 601, 1800, 1801, 3600, 3601])
            yield _generate_cdc_message(random, table, ts, change_types, id_pools)
    for table in random.choices(_OTHER_TABLES + ["coupon_use", "cart_info"], k=700):
        ts = (
            BASE_MIDNIGHT_SECONDS
            + random.randrange(9) * DAY_SECONDS
            + random.choice([-1800, -1, 0, 1, 600, 27_000])
        )
        yield _generate_cdc_message(
            random,
            table,
            ts,
            ["insert", "update"],
            {"id": list(range(1, _ROWS_PER_TABLE))},
        )


def _generate_routing_rule_messages(random: Random) -> Iterator[Message]:
    pools = {
        "source_table": ["user_info", "sku_info", "base_category", "unknown"],
        "sink_table": ["dim_a", "dim_b", "Dim/../A"],
        "sink_columns": [
            "id,name,Name",
            "id,nick_name,price,id",
            "price,tm_id,id,user_level",
            "id, name,",
            "name",
        ],
        "sink_pk": [None, None, "id", "tm_id,id"],
    }
    for index in range(30):
        row_image = random.choice(["after"] * 7 + ["before"])
        yield _sent(
            random,
            ROUTING_RULES,
            BASE_MIDNIGHT_MS + (index // 3 - 1) * DAY_MS,
            {row_image: _sample_fields(random, pools)},
        )


def _generate_feed_messages(random: Random) -> Iterator[Message]:
    for _ in range(120):
        arrived_ms = BASE_MIDNIGHT_MS + random.randrange(9) * DAY_MS
        person_id = random.choice([*map(str, range(25)), "", '"7"', " 7"])
        name = random.choice(
            ["Al", "Bo", "", '""', '"Li, ""Jo"""', " é ", "too,many", "back\\slash"]
        )
        age = random.choice(["30", "41", "", "-2", '"5"', "old", " 6", str(2**31)])
        yield Message(
            NAME_FEED,
            arrived_ms,
            random.choice([f"{person_id},{name}"] * 9 + [None, person_id]),
        )
        for _ in range(2):
            yield Message(
                AGE_FEED,
                arrived_ms + random.choice([-10_001, -10_000, 0, 10_000, 10_001]),
                f"{person_id},{age}",
            )
        yield Message(
            CODE_FEED, arrived_ms, random.choice([None, "", *_build_code_pool("1101")])
        )
        key = random.choice(
            [json.dumps({"id": random.randrange(15)})] * 9 + [None, "{}", "3"]
        )
        profile = _sample_fields(
            random, {"id": [1, "2"], "name": _TEXTS, "age": _COUNTS}
        )
        profile_message = _sent(random, PROFILE_CHANGELOG, arrived_ms, profile, key)
        yield (
            profile_message._replace(payload=None)
            if random.random() < 0.25
            else profile_message
        )
