"""Small source tables that cover edge cases. All values, valid or malformed, are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

from tests.support import utc_timestamp

# Cutoff timestamps used by the analyses, plus two year boundaries.
BOUNDARY_DATES = (
    "2012-06-19 2012-07-28 2012-09-10 2012-10-06 2012-10-27 2012-11-10 2012-11-27 2013-01-01 "
    "2013-01-06 2013-04-06 2013-08-25 2013-09-25 2013-10-01 2013-10-25 2013-11-12 "
    "2013-11-26T12:00 2013-12-12 2014-01-01 2014-01-12"
).split()

URLS = (
    "/home /HOME /lander-1 /products /Products /product/otter /product/heron /Product/Otter?x=1 "
    "/cart /shipping /billing /billing-2 /thank-you-for-your-order /search?q=a?b ?"
).split()

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    'ends in \\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "#hash",
    "\\N",
    "null",
    "é",
    "é",
    "￮",
    "🚲",
    "tab\there",
]

BAD_DATES = [
    "",
    "unknown",
    "2017-02-30",
    "2017-2-3",
    "1990-06",
    "0000-01-01",
    " 2017-10-01",
    None,
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "not json",
    "{}",
    '{"category": "toys", "timestamp": 1693915200',
    '{"category": "toys", "timestamp": 1693915200} trailing',
    '{"category": "toys", "timestamp": 1693915200}}',
    '{"category": "toys", "timestamp": 1693915200},{"category": "toys"}',
    '[{"category": "toys", "timestamp": 1693915200}]',
    "{'category': 'toys', 'timestamp': 1693915200}",
    '{"Category": "toys", "timestamp": 1693915200}',
    '{"category": "toys", "timestamp": 1693915200, "price": 1e999}',
    ' {"extra": {"category": "x", "a": [1, {}]}, "category": "toys", "timestamp": 1693915200}\n',
]


class _RandomDataGenerator(Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def near_boundary(self) -> datetime:
        offset_seconds = self.choice([0, 0, -1, 1, self.randint(-900_000, 900_000)])
        return utc_timestamp(self.choice(BOUNDARY_DATES)) + timedelta(
            seconds=offset_seconds
        )

    def ids(self, count: int) -> list[int]:
        """Return unique ascending IDs, ranging from negative values to beyond double precision."""
        small_ids = sorted(self.sample(range(-50, 100 * count), count - 20))
        return small_ids + [2**60 + offset for offset in range(20)]

    def money(self) -> Decimal | None:
        return self.mostly([Decimal(self.randint(-500, 9_999)) / 100], [None])


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    sessions = [
        {
            "website_session_id": session_id,
            "created_at": rng.near_boundary(),
            "utm_source": rng.mostly(
                ["gsearch", "GSearch", "bsearch"], [None, None, "", "x "], 0.3
            ),
            "utm_campaign": rng.mostly(
                ["nonbrand", "NONBRAND"], ["brand", None, "nonbrand "], 0.3
            ),
            "http_referer": rng.choice(
                [None, "", "https://www.GSearch.example", "https://x.example"]
            ),
            "device_type": rng.mostly(["desktop", "Mobile"], [None, "", "tablet"]),
        }
        for session_id in rng.ids(500)
    ]
    session_starts = {row["website_session_id"]: row["created_at"] for row in sessions}
    session_starts |= {orphan_id: rng.near_boundary() for orphan_id in range(-90, -70)}
    crawler_session_id = sessions[7]["website_session_id"]
    view_events = [
        (session_id, started_at + timedelta(seconds=rng.choice([0, 0, 1, -1, 700_000])))
        for session_id, started_at in session_starts.items()
        for _ in range(rng.choice([0, 1, 1, 2, 5, 12]))
    ] + [(crawler_session_id, rng.near_boundary()) for _ in range(900)]
    rng.shuffle(view_events)
    pageviews = [
        {
            "website_pageview_id": pageview_id,
            "website_session_id": session_id,
            "created_at": viewed_at,
            "pageview_url": rng.mostly(URLS, [None, "", "/home "], 0.08),
        }
        for pageview_id, (session_id, viewed_at) in zip(
            rng.ids(len(view_events)), view_events, strict=True
        )
    ]
    for pageview in pageviews[:400]:
        if pageview["pageview_url"] in ("/lander-1", "/billing-2"):
            pageview["pageview_url"] = "/products"
    orders = [
        {
            "order_id": order_id,
            "website_session_id": rng.mostly(
                list(session_starts), [None, crawler_session_id, -1_000]
            ),
            "created_at": rng.near_boundary(),
            "primary_product_id": rng.choice([1, 2, 3, None]),
            "items_purchased": rng.choice([1, 2, None]),
            "price_usd": rng.money(),
            "cogs_usd": rng.money(),
        }
        for order_id in rng.ids(250)
    ]
    items = [
        {
            "order_item_id": item_id,
            "order_id": rng.mostly([row["order_id"] for row in orders], [-1_000]),
            "created_at": rng.near_boundary(),
            "product_id": rng.choice([1, 2, 3, None]),
            "price_usd": rng.money(),
        }
        for item_id in rng.ids(400)
    ]
    refunds = [
        {
            "order_item_refund_id": refund_id,
            "order_item_id": rng.mostly(
                [row["order_item_id"] for row in items[::4]], [-1_000]
            ),
            "created_at": rng.near_boundary(),
            "refund_amount_usd": rng.money(),
        }
        for refund_id in rng.ids(80)
    ]
    return {
        "website_sessions": sessions,
        "website_pageviews": pageviews,
        "web_orders": orders,
        "order_items": items,
        "order_item_refunds": refunds,
    }


def _generate_messages(rng: _RandomDataGenerator) -> list[dict]:
    def generate_int_field(common_value: int) -> object:
        edge_cases = [None, "2", 2.0, -3, 2**31 - 1, 2**31, True, [1], {"a": 1}]
        return rng.mostly([common_value], edge_cases, 0.1)

    messages = []
    for index in range(500):
        base_time = rng.choice(["2023-09-05", "2023-09-05T12:00:30", "2023-09-06"])
        received_at = utc_timestamp(base_time) + timedelta(
            seconds=rng.randint(-40, 40) * 5 + rng.choice([0, 0.7])
        )
        event_time = int(received_at.timestamp()) - rng.choice(
            [0, 0, -1, 60, 120, 150, 86_400]
        )
        payload = {
            "category": rng.mostly(
                ["toys", "tea"], [None, "", "Toys", " tea ", 7, True, "é\n"]
            ),
            "location": rng.mostly(["Town"], [None, *EDGE_CASE_STRINGS]),
            "payment_method": "card",
            "price": rng.mostly(
                [rng.randint(1, 999) / 4], [None, "1.5", "NaN", 3, False]
            ),
            "timestamp": rng.mostly(
                [event_time], [None, 0, 1, -5, 2**31, str(event_time)], 0.08
            ),
        }
        for name in ("product_id", "quantity", "transaction_id", "user_id"):
            payload[name] = generate_int_field(2)
        if index < 3:
            payload["category"] = ["x" * 255 + " ", "x" * 256, "🚲" * 255][index]
        messages.append(
            (received_at, rng.choice([None, "1", str(index)]), json.dumps(payload))
        )
    messages += [
        (utc_timestamp("2023-09-05T12:00"), "1", malformed)
        for malformed in MALFORMED_PAYLOADS
    ]
    for received_at, key, value in rng.sample(messages, 60):
        resent_at = received_at + timedelta(seconds=rng.choice([1, 50_000]))
        messages.append((resent_at, rng.mostly([key], ["other", ""]), value))
    return [
        {
            "msg_offset": offset,
            "received_at": received_at,
            "msg_key": key,
            "msg_value": value,
        }
        for offset, (received_at, key, value) in enumerate(
            sorted(messages, key=lambda row: row[0])
        )
    ]


def _generate_flight_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    airport_codes = ["XAAA", "XBBB", "XCCC", "xaaa", "XAAA ", "", "\\N", None]
    edge_case_times = [
        None,
        0,
        -1,
        -62_135_596_800,
        -62_135_596_801,
        253_402_300_799,
        253_402_300_800,
        2**62,
    ]
    records = [
        {
            "icao24": rng.choice(["a1", "b2", None]),
            "callsign": rng.mostly(["ZZ1     "], [None, *EDGE_CASE_STRINGS]),
            "est_departure_airport": rng.choice([*airport_codes, "XNEW", "XONE"]),
            "est_arrival_airport": rng.choice([*airport_codes, "XNEW", "XONE"]),
            "first_seen": rng.mostly([1_700_000_000], edge_case_times, 0.3),
            "last_seen": rng.mostly([1_700_003_600], edge_case_times, 0.3),
            "direction": rng.mostly(
                ["arrival", "departure"], ["Arrival", "overflight"], 0.05
            ),
            "extract_date": date(2024, 11, 3)
            - timedelta(rng.choice([0, 1, 5, 364, 365, 366])),
        }
        for _ in range(400)
    ]
    duplicates = [
        row | {"extract_date": date(2024, 11, 2)} for row in records[:40]
    ] + records[:10]
    airports = [
        {
            "c0": rng.choice(EDGE_CASE_STRINGS),
            "c2": rng.choice(EDGE_CASE_STRINGS),
            "c3": rng.mostly(["Aland", "Bland"], [None, *EDGE_CASE_STRINGS], 0.6),
            "c5": code,
            "c6": rng.choice(
                ["12.5", "-0.25", "7", "\\N", "", "NaN", "Infinity", "1d", None]
            ),
            "c7": rng.choice(["100.125", "+3.5", ".5", "north"]),
            "c13": rng.choice(EDGE_CASE_STRINGS),
        }
        for code in [*airport_codes * 4, "XONE"]
    ]
    return {
        "flight_records": records + duplicates,
        "airport_rows": [*airports, airports[0], {}],
    }


def _generate_customer_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_text(*common_values: str) -> object:
        return rng.mostly(list(common_values), [None] * 10 + EDGE_CASE_STRINGS, 0.08)

    def generate_person() -> dict:
        birth_dates = [
            "1997-12-20",
            "1997-12-21",
            "1987-12-20",
            "1977-12-20 08:00",
            "1967-06-01",
        ]
        return {
            "first_name": generate_text("Ana", "Bo"),
            "last_name": rng.choice(["Vel", None, ""]),
            "gender": generate_text("Female", "Male", "F", "M", "U", "Femal", "female"),
            "past_3_years_purchases": rng.mostly(
                list(range(100)), [None, -5, 2**31 - 1], 0.05
            ),
            "dob": rng.mostly(
                birth_dates, [*BAD_DATES, "2048-01-01", "0001-01-01", "2000-02-29"]
            ),
            "job_title": rng.mostly(["Cook", "Clerk"], [None, ""], 0.2),
            "job_industry_category": generate_text("Health", "Retail", "health"),
            "wealth_segment": generate_text("Mass Customers", "High Net Worth"),
            "deceased_indicator": rng.mostly(["N"], ["Y", "Yes", "y", "", None]),
            "owns_car": generate_text("Yes", "No"),
            "tenure": rng.mostly(
                [1.0, 7.9, 12.0], [None, nan, inf, -0.5, -0.0, 0.0, 1e19]
            ),
        }

    def generate_address() -> dict:
        return {
            "address": rng.choice(EDGE_CASE_STRINGS),
            "postcode": rng.mostly([2000], [None], 0.05),
            "state": generate_text(
                "NSW", "VIC", "New South Wales", "Victoria", "victoria", "Victoria "
            ),
            "country": "Australia",
            "property_valuation": rng.choice([1, 6, 7, 10, 11, None]),
        }

    def generate_customer_id() -> object:
        return rng.mostly(list(range(120)), [None, 5, 5, -5, 2**60, 2**60 + 1], 0.3)

    def generate_transaction() -> dict:
        dates = [
            "2017-09-30",
            "2017-10-01",
            "2017-12-30 23:59",
            "2017-12-31",
            "2017-03-04",
        ]
        edge_case_costs = [
            "$1,234.50",
            "$53.62 ",
            "12.345",
            "$1234.50",
            "-$5",
            "tbc",
            "$",
            "$9.99\n",
            None,
        ]
        product_columns = ("brand", "product_line", "product_class", "product_size")
        return {
            "transaction_id": rng.mostly(list(range(500)), [None], 0.03),
            "product_id": rng.choice([0, 1, 2]),
            "customer_id": generate_customer_id(),
            "transaction_date": rng.mostly(dates, BAD_DATES, 0.06),
            "online_order": rng.mostly([True, False], [None], 0.03),
            "order_status": rng.mostly(
                ["Approved"], ["Cancelled", "cancelled", "", None]
            ),
            **{name: generate_text("a") for name in product_columns},
            "list_price": rng.mostly(
                [71.49, 2091.47], [1.005, 0.125, 1e17, nan, inf, None], 0.1
            ),
            "standard_cost": rng.mostly(["$53.62", "$388.92"], edge_case_costs, 0.3),
            "product_first_sold_date": rng.mostly(
                [41245.0],
                [41245.9, -0.5, -693_595.0, -693_596.0, 2_958_463.0, 1e12, nan],
                0.1,
            ),
            "unnamed_13": rng.mostly([None], ["x", ""], 0.05),
        }

    demographics = [
        {
            "row_no": row_no,
            "customer_id": generate_customer_id(),
            **generate_person(),
            "default_text": generate_text("junk"),
        }
        for row_no in rng.ids(300)
    ]
    for row in demographics[:3] + demographics[100:200]:
        row["job_title"] = None
    demographics.append(demographics[50] | {"row_no": 10**9})
    transactions = [generate_transaction() for _ in range(700)]
    sparse_rows = [
        {"brand": "a"},
        {"product_line": "a"},
        {"brand": "a", "product_line": ""},
        {},
        {},
    ]
    return {
        "customer_demographics": demographics,
        "customer_addresses": [
            {
                "row_no": row_no,
                "customer_id": generate_customer_id(),
                **generate_address(),
            }
            for row_no in rng.ids(200)
        ],
        "customer_transactions": transactions + transactions[:30] + sparse_rows,
        "prospects": [
            {
                "row_no": row_no,
                **generate_person(),
                **generate_address(),
                "list_rank": rng.choice([*range(30), None]),
            }
            for row_no in rng.ids(400)
        ],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all twelve source tables as shuffled lists of row dictionaries."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_shop_tables(rng)
        | _generate_flight_tables(rng)
        | _generate_customer_tables(rng)
    )
    tables["transaction_messages"] = _generate_messages(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
