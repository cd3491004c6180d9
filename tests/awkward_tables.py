"""Edge-case data for the source tables. All values, including the malformed text and addresses, are synthetic."""

import random
from datetime import date, datetime, time, timedelta

HOT_CUSTOMER = 1
CUSTOMERS = [-4, 0, *range(2, 40), 2**40, 2**63 - 1]

DAYS = [
    date.fromisoformat(text)
    for text in (
        *(
            "2020-12-31",
            "2021-01-01",
            "2021-08-31",
            "2021-09-01",
            "2021-11-07",
            "2021-12-13",
            "2022-02-18",
        ),
        *(
            "2022-02-19",
            "2022-03-12",
            "2022-03-13",
            "2022-03-14",
            "2022-04-12",
            "2022-05-19",
            "2022-05-20",
        ),
        *(
            "2022-06-17",
            "2022-06-18",
            "2022-07-17",
            "2022-07-18",
            "2022-07-19",
            "2022-07-31",
            "2022-08-01",
        ),
        *("2022-08-16", "2022-08-17", "2022-08-18"),
    )
]
# DST transitions in New York: 02:30 does not exist on 2022-03-13, and 01:30 occurs twice on 2021-11-07.
TIMES = [
    time.fromisoformat(text)
    for text in (
        *(
            "00:00:00",
            "00:30:00",
            "01:30:00",
            "01:59:59.999999",
            "02:00:00",
            "02:30:00",
            "02:30:00.000001",
        ),
        *(
            "03:30:00",
            "04:30:00.000002",
            "12:00:00.25",
            "22:00:00",
            "23:30:00",
            "23:59:59.999999",
        ),
    )
]
AMOUNTS = [
    *("10", "10", "25.5", "99.99", "0.1", "0.2", "1200", "0"),
    *("-5.", ".5", "+7", " 12 ", "1.25e3", "1E-2", "0.0001"),
]
BAD_AMOUNTS = [
    None,
    "",
    " ",
    "1,250",
    "45f",
    "2d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "7\n",
    "\t7",
    "٣",
    ".",
    "1e",
]
BAD_RETAILERS = [
    None,
    "",
    " ",
    "99999998",
    "099999999",
    "12.0",
    "undefined",
    "777",
    "3\n",
    "9" * 20,
    "٣",
    "+",
    "1_0",
]
CATEGORY_LISTS = [
    *(
        "[1]",
        "[1,2]",
        "[2, 1]",
        "3",
        "[03, 7]",
        "[[4]]",
        "[]",
        "",
        "[5]",
        "[+6]",
        "[1,99]",
        "[7,7]",
        "][",
    ),
    *(
        None,
        "[ ]",
        "[3,]",
        '["3"]',
        "[99]",
        "[8]",
        "[1,x]",
        f"[1,{'9' * 20}]",
        " [1]",
        "[1]\n",
        "[-1]",
    ),
]
STORE_NAMES = [
    "Alder",
    "Alder",
    "alder",
    "Birch",
    "Cedar ",
    "Cedar",
    "",
    None,
    "Ｚed",
    "😀 Shop",
    "Promotional",
    "a|b",
]
CATEGORY_NAMES = {
    -1: "Toys",
    1: "Café",
    2: "Books",
    3: "books",
    4: "Café",
    5: "Ｚoo",
    6: "😀",
    7: "",
    8: None,
}


def generate_edge_case_rows(seed, num_scans=1500):
    """Generate rows for every source table, with ties, nulls, duplicates, orphaned foreign keys and skew.

    One hot customer accounts for about a third of the activity rows.
    """
    rng = random.Random(seed)

    def nullable(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def random_timestamp():
        return nullable(datetime.combine(rng.choice(DAYS), rng.choice(TIMES)))

    def random_customer_id():
        other_id = CUSTOMERS[int(len(CUSTOMERS) * rng.random() ** 3)]
        return nullable(
            rng.choices([HOT_CUSTOMER, other_id, rng.randrange(100, 160)], [4, 7, 1])[0]
        )

    def inject_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def make_scan(scan_id):
        created_at = random_timestamp()
        store_id = int(len(CATEGORY_LISTS) * rng.random() ** 2)
        return {
            "id": scan_id,
            "customer_id": random_customer_id(),
            "created_at": created_at,
            "response": rng.choice([0, 1, 1, 1, 1, 1, 2, 3, 4, 4, 5, 6, 7, -1, None]),
            "bill_total": inject_edge_case(rng.choice(AMOUNTS), BAD_AMOUNTS),
            "retailer_id": inject_edge_case(
                rng.choice(["{}", "{}", " {} ", "00{}", "+{}"]).format(store_id),
                BAD_RETAILERS,
            ),
            "mall_id": nullable(rng.choice([1, 1, 2, 10, -3])),
            "bill_number": inject_edge_case(
                f"n{rng.randrange(900)}",
                [None, "", " ", "a1", " A1 ", "é1", "É1", "a1\t"],
            ),
            "received_at": nullable(
                created_at
                and created_at + timedelta(hours=rng.choice([0, 0, 0, 1, 30, 900, -30]))
            ),
        }

    def make_profile(customer_id):
        return {
            "id": customer_id,
            "created_at": inject_edge_case(
                random_timestamp(), [datetime(1969, 12, 31, 23), datetime(2022, 9, 5)]
            ),
            "preferred_mall_id": nullable(rng.choice([1, 2, 5]), 0.2),
            "user_name": nullable(f"member{customer_id}"),
            "first_name": rng.choice(["", "Ådne", None]),
            "last_name": nullable("O'Test"),
            "last_login": random_timestamp(),
            "email": inject_edge_case(
                f"m{customer_id}@example.com",
                [None, "none", "x@example.com", " X@Example.com "],
            ),
            "gender": rng.choice(["F", "f", "M", None]),
            "dob": nullable(date(1970, 1, 1), 0.3),
            "signup_source": rng.choice(["app", "App", "", None]),
            "tier_id": nullable(rng.randint(1, 3), 0.2),
            "is_active": rng.choice([1, 1, 1, 0, 2, None]),
        }

    def make_offers():
        end_dates = [
            None,
            *DAYS[8::4],
            date(9999, 12, 31),
            *(date(2022, 9, day) for day in (1, 2, 15, 16)),
        ]
        eligible_offers = [
            {"id": offer_id, "categorization": 1, "end_date": end_date}
            for offer_id, end_date in enumerate(end_dates)
        ]
        return [
            *eligible_offers,
            {"id": 10, "categorization": 2},
            {"id": 11},
            {"id": 50, "categorization": 1},
        ]

    def make_offer_transactions(offer_type):
        return [
            {
                "id": transaction_id,
                "customer_id": random_customer_id(),
                f"{offer_type}_id": nullable(rng.randrange(13)),
                "created_at": random_timestamp(),
                f"{offer_type}_redeem_date_time": nullable(random_timestamp(), 0.4),
            }
            for transaction_id in range(-10, num_scans // 4)
        ]

    def make_fcm_token():
        return {
            "customer_id": random_customer_id(),
            "created_at": random_timestamp(),
            "device": rng.choice(["android", "Android", "android ", "", None]),
            "reason": rng.choice(
                [
                    "Token Invalidated By Script",
                    "token invalidated by script",
                    "Logout",
                    None,
                ]
            ),
        }

    def make_game_play():
        return {
            "customer_id": random_customer_id(),
            "game": rng.choice(["scratch_card", "spin_wheel", "scan_win", "Scan_Win"]),
            "id": nullable(rng.randrange(50), 0.3),
            "created_at": random_timestamp(),
            "is_awarded": rng.choice([0, 1, 2, None, None]),
        }

    def make_app_event():
        return {
            "user_id": random_customer_id(),
            "kind": rng.choice(
                [
                    "notification_click",
                    "notification_click",
                    "news_feed",
                    "transfer",
                    "other",
                ]
            ),
            "id": nullable(rng.randrange(50), 0.3),
            "created_at": random_timestamp(),
        }

    def make_ledger_entry():
        return {
            "customer_id": random_customer_id(),
            "ledger": rng.choice(["gems", "points", "points", "stars"]),
            "id": nullable(rng.randrange(50), 0.3),
            "created_at": random_timestamp(),
            "entry_type": rng.choice([1, 1, 1, 2, 2, 3, None]),
            "debit_type": rng.choice([1, 2, 3, None]),
            "credit_type": rng.choice([12, 12, 1, None]),
            "entry_value": rng.choice([5, 10, 10, 40, 2**40, 0, -5, None]),
            "referred_id": nullable(
                rng.choice([random_customer_id(), rng.randrange(100, 160)]), 0.2
            ),
        }

    return {
        "categories": [
            {"id": category_id, "category_name": name}
            for category_id, name in CATEGORY_NAMES.items()
        ],
        "retailers": [
            {
                "id": retailer_id,
                "retailer_name": rng.choice(STORE_NAMES),
                "mall_id": nullable(1),
                "retailer_category_id": category_list,
            }
            for retailer_id, category_list in [
                *enumerate(CATEGORY_LISTS),
                (99999998, "[x]"),
                (99999999, "[1]"),
            ]
        ],
        "coupons": make_offers(),
        "rewards": make_offers(),
        "customer_users": [
            make_profile(customer_id)
            for customer_id in [HOT_CUSTOMER, *CUSTOMERS[1:], *range(120, 170)]
        ],
        "customer_scans": [
            make_scan(scan_id)
            for scan_id in rng.sample(range(-50, 3 * num_scans), num_scans)
        ],
        "customer_fcm": generate_with_duplicates(make_fcm_token, num_scans // 6),
        "coupon_transactions": make_offer_transactions("coupon"),
        "reward_transactions": make_offer_transactions("reward"),
        "game_plays": generate_with_duplicates(make_game_play, num_scans // 5),
        "app_activity": generate_with_duplicates(make_app_event, num_scans // 3),
        "ledger_entries": generate_with_duplicates(make_ledger_entry, num_scans // 3),
    }
