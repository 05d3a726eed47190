"""Small edge-case input tables with nulls, ties, duplicates, overlapping IDs and boundary values.

All data is synthetic, including the malformed URLs and amounts.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

HOUSES = [101, 103, 105, 106, 112, 119, 900]
LOTS = range(1, 41)
USERS = [*range(1, 14), *range(95, 125)]
AMOUNTS = ["0", "9", "10", "10.5", "12.50", "100", "100.01", "250", "99999"]
SOURCES = (
    ["focus"] * 4 + ["other"] * 4 + [None] * 6 + ["Focus", "uncertain", "", "épost"]
)
CURRENCIES = {101: ["SEK"], 105: ["SEK", "NOK"], 112: [None], 119: ["ISK"]}
PROGRAMS = {101: ["quillhall", "101"], 105: ["platform", "105"], 112: ["77", "112"]}
# Boundaries of the periods and excluded months, plus the hour skipped by the Swedish DST transition.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *(
            "2024-11-01",
            "2024-12-01",
            "2025-01-01",
            "2025-02-14 12:00",
            "2025-03-30 02:00",
            "2025-03-30 03:00",
        ),
        *(
            "2025-05-31",
            "2025-06-01",
            "2025-08-01",
            "2025-10-26 03:00",
            "2025-12-31",
            "2026-01-01",
        ),
    )
]
EDGE_CASE_VALUES = [
    None,
    "",
    "  ",
    " 10 ",
    "10\n",
    "\t",
    "1e2",
    "-9",
    "10.",
    ".5",
    "10.500",
    "１０",
    "1" * 13,
    "010",
]
EDGE_CASE_URL_SUFFIXES = [
    "/",
    "#top",
    "\n",
    "?a=1/7",
    "??5",
    "/" + "1" * 19,
    "/" + "1" * 18,
    "x",
    "٣",
    "?" + "q" * 3000,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def or_null(value, probability=0.08):
        return None if rng.random() < probability else value

    def or_edge_case(value, edge_cases, probability=0.12):
        return pick(edge_cases) if rng.random() < probability else value

    def jitter(ts):
        return ts + timedelta(
            seconds=pick([0, 0, 0, -0.000001, 0.9, 1, 1.999, 2, -1, -2, 30, 86400])
        )

    def make_ts(lot):
        return or_null(jitter(or_edge_case(TIMESTAMPS[2 + lot % 9], TIMESTAMPS)), 0.03)

    def make_url(house, lot):
        base_url = f"https://www.h{house}.example/lot/{or_edge_case('', ['0', '-', 'é'], 0.05)}{lot}"
        return or_null(base_url + or_edge_case("", EDGE_CASE_URL_SUFFIXES, 0.25))

    def make_program_id(house):
        return or_edge_case(
            pick(PROGRAMS.get(house, [str(house)])),
            [None, f" {house}", f"0{house}", "platform"],
            0.05,
        )

    def make_load_date():
        return date(2025, 3, 25) + timedelta(days=rng.randrange(110))

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    lots = [(house, lot) for house in HOUSES for lot in LOTS]
    # Skew the distribution so some lots get many bids and others get none.
    skewed_lots = [lot_key for lot_key in lots for _ in range(pick([0, 1, 1, 2, 6]))]

    entered_bids = [
        (
            bid_id,
            house,
            or_null(lot, 0.03),
            or_null(pick(USERS)),
            or_null(pick(AMOUNTS)),
            make_ts(lot),
            or_null("max"),
        )
        for house in HOUSES
        for bid_id, lot in enumerate(
            rng.choices(
                [lot for house_id, lot in skewed_lots if house_id == house], k=250
            ),
            1,
        )
    ]

    def make_lot_win(house, lot):
        bid_ids = [bid[0] for bid in entered_bids if bid[1:3] == (house, lot)]
        price = or_null(
            or_edge_case(pick(AMOUNTS), ["-12.50", "999999999999.99"], 0.03)
        )
        fees = or_null(pick(["22.50", "0.05"])), or_null(pick(["1.0050", "12.3449"]))
        return (
            lot,
            house,
            price,
            pick([*bid_ids, 9999, None]),
            or_null(pick(USERS)),
            *fees,
        )

    def make_event(house, lot):
        event_type = pick(
            [("bid", "placed")] * 7
            + [("registration", "completed"), ("Bid", "placed"), (None, None)]
        )
        label = or_edge_case(f"lot {lot}", [None, "Live bid", f"Lot {lot}"], 0.2)
        currency = or_null(pick(CURRENCIES.get(house, ["SEK", "sek"])))
        visitor = pick(SOURCES), or_null(or_edge_case(rng.randrange(120), [7], 0.2))
        value = or_edge_case(pick(AMOUNTS), EDGE_CASE_VALUES)
        return (
            make_program_id(house),
            make_url(house, lot),
            *event_type,
            label,
            value,
            currency,
            *visitor,
            make_ts(lot),
            make_load_date(),
        )

    def make_listing(house, lot):
        title = or_null(
            pick(["Vase", "vase ", "Två\nrader", "", "😀 chair", "ﬁne chair"])
        )
        times = or_null(jitter(pick(TIMESTAMPS))), or_null(pick(TIMESTAMPS[:3]), 0.3)
        store = pick(["archive"] * 5 + ["live"] * 5 + ["Archive"])
        return (
            rng.randrange(300),
            store,
            or_null(house),
            title,
            make_url(house, lot),
            or_null(pick([1, 2, 3, 77])),
            *times,
        )

    return {
        "houses": [
            (101, 'Åby "Online", Ltd ', True),
            (101, "Aby", False),
            (103, "", None),
            (103, None, False),
            (105, "Back\\slash\nand break", None),
            *[(house, f"House {house}", True) for house in (106, 112, 112, 119, 134)],
            (None, "Nameless", True),
        ],
        "currency_rates": [
            *[("SEK", "0.090565")] * 2,
            ("SEK", None),
            ("DKK", "0.134409"),
            ("EUR", "1"),
            ("NOK", "0.08"),
            ("NOK", "0.09"),
            (" SEK", "5"),
            ("", "2"),
            (None, "3"),
        ],
        "house_pricing": [
            *[(101, "Percent", "0.0175", None, None, "SEK")] * 2,
            (103, "Hybrid", "0.0225", "300", None, "DKK"),
            (105, "Hybrid", "0.01", None, None, "SEK"),
            (106, "Fixed", None, None, "45.55", "EUR"),
            (106, "Fixed", None, None, "45.56", "EUR"),
            (112, "", "0.01", None, None, ""),
            (112, None, "0.01", None, None, None),
            (118, "Hybrid", "0.01", "100", None, "SEK"),
            (119, pick(["Hybrid", "Fixed", "Percent"]), "0.01", "100", "70", "ISK"),
            (134, "Fixed", None, None, "1000", "SEK"),
            (None, "Fixed", None, None, "1", "SEK"),
        ],
        "categories": [(1, "Art"), (2, "Övrigt"), (3, None)],
        "auctions": [
            (auction_id, house, or_null(ts), or_null(jitter(ts), 0.03))
            for house in HOUSES
            for auction_id, ts in enumerate(TIMESTAMPS[2:])
        ],
        "inventory": [
            (
                lot,
                house,
                or_null(rng.randrange(11), 0.03),
                or_null(pick([1, 2, 3, 77])),
                make_ts(lot),
            )
            for house, lot in lots
            if rng.random() < 0.95
        ],
        "lot_wins": [
            make_lot_win(house, lot) for house, lot in lots if rng.random() < 0.8
        ],
        "bid_audit": with_duplicates(
            [
                (or_null(lot), house, or_null(pick(AMOUNTS)))
                for house, lot in skewed_lots
            ]
        ),
        "entered_bids": entered_bids,
        "listings": with_duplicates([make_listing(*pick(lots)) for _ in range(700)]),
        "tracking_events": with_duplicates(
            [make_event(*pick(skewed_lots)) for _ in range(2500)]
        ),
        "tracking_clicks": with_duplicates(
            [
                (
                    make_program_id(house),
                    make_url(house, lot),
                    make_ts(lot),
                    make_load_date(),
                )
                for house, lot in rng.choices(skewed_lots, k=600)
            ]
        ),
    }
