"""A small banking dataset of edge cases: ties, nulls, hot keys, extreme values and malformed text.

All data is synthetic, and much of it is intentionally invalid.
"""

import random
from datetime import datetime, timedelta

from tallyhouse.schema import RAW_SCHEMAS, STATUSES, TYPES

LARGE_ID = 2**62

TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2024-05-11 23:59:59.999999",
    "2024-05-12 00:00:00",
    "2025-05-11 23:59:59",
    "2025-05-12 00:00:00",
    "2025-06-01 00:00:00",
    # DST transitions in New York: the first timestamp is ambiguous and the second does not exist.
    "2025-11-02 01:30:00",
    "2026-03-08 02:30:00",
    "2026-03-08 01:59:30",
    "2026-03-08 03:00:10",
    "2026-02-09 23:59:59",
    "2026-02-10 00:00:00",
    "2026-03-31 00:00:00",
    "2026-03-31 00:00:01",
    "2026-03-31 00:02:01",
    "2026-03-31 00:04:01.000001",
    "2026-04-10 23:59:59",
    "2026-04-11 00:00:00",
    "2026-05-11 23:59:59",
    "2026-05-11 23:59:59.500000",
    "2026-05-12 00:00:00",
    "2999-12-31 12:00:00",
]
DAY_FIRST_DATES = [
    "29/02/2020",
    "01/01/1990",
    "10/05/2026",
    "11/05/2026",
    "12/05/2026",
    " 05/06/2001 ",
]
INVALID_DATES = ["31/02/2020", "1/2/2020", "2020-01-31", "01/01/0000", "01/01/2020\n"]
INVALID_DATES += ["01/01/+10000", ""]
TEXTS = [
    "",
    "   ",
    "\ttab ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "Straße",
    "é😀" * 51,
    "x" * 100,
    "x" * 256,
    "50%_off",
]
EMAILS = [
    "",
    " ",
    "a@b.co",
    "A@B.CO",
    " a@b.co",
    "a@b.c",
    "a b@c.de",
    "a\xa0@c.de",
    "a@b.co\n",
]
EMAILS += ["a@.co", "a@..c", "a@b.", "@b.co", "a@@b.co", "l" * 150 + "@b.co"]
PHONES = [
    "0000000",
    "012345678",
    "+1 (234) 5678",
    "123456",
    "1234567\n",
    "n/a",
    "9" * 21,
]
NUMBERS = ["7", "-0", "007", " 12 ", "1.005", "-1.005", "1.", ".5", "+1", "1e3"]
NUMBERS += ["N/A", "1,250.00", " "]
NUMBERS += [
    "999.994",
    "999.995",
    "9999999999999.99",
    "9999999999999.995",
    "9" * 19,
    "0" * 40 + "1",
]
RAW_TIMESTAMPS = [
    "2026-03-08 02:30:00",
    "2026-03-31",
    "2025-06-01",
    "2026-03-31 00:00:01",
]
INVALID_TIMESTAMPS = [
    "2026-02-30",
    "2026-01-01 24:00:00",
    "2026-1-1",
    "0000-01-01",
    "2026-01-01T10:00:00",
]
SEARCH_TERMS = [
    "ar",
    "AR",
    "%",
    "_",
    "a_o",
    "ar%o",
    "\\%",
    "\\_",
    "\\a",
    "k\\\\s",
    "0\\",
]
SEARCH_TERMS += ["É", "😀", "ss", "zz"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.customer_ids = [-5, 0, LARGE_ID, *range(1, 90)]
        self.account_ids = [-5, 0, LARGE_ID, *range(1, 220)]

    def pick(self, typical_values, edge_values=(), odd_share=0.15):
        """Sample an edge case or null with probability ``odd_share``, otherwise a typical value."""
        candidates = (
            [*edge_values, None] if self.rng.random() < odd_share else typical_values
        )
        return self.rng.choice(list(candidates))

    def label(self, allowed_values):
        first = allowed_values[0]
        return self.pick(
            [first, first, first, *allowed_values],
            [f" {first} ", first.upper(), "", "a_b_c d"],
        )

    def parent(self, ids):
        return (
            1
            if self.rng.random() < 0.35
            else self.pick(ids[:40], [*ids[40:44], 999_999])
        )

    def delivered(self, rows):
        rows = rows + self.rng.choices(rows, k=len(rows) // 10) + rows[:1] * 5
        self.rng.shuffle(rows)
        return rows

    def arrival(self):
        minutes = self.rng.randrange(0, 300, 10)
        return datetime(2026, 3, 8) + timedelta(
            minutes=minutes, microseconds=minutes % 20 * 50_000
        )

    def customer(self, customer_id):
        return {
            "id": customer_id,
            "name": self.pick(["Marion Ash", " carlos ", "Bo"], TEXTS),
            "email": self.pick(
                [f"u{customer_id}@example.org"], EMAILS, 0.3 if customer_id > 9 else 0
            ),
            "phone": self.pick([str(5_550_000 + self.rng.randrange(120))], PHONES),
            "address": self.pick(TEXTS),
            "date_of_birth": self.pick(
                DAY_FIRST_DATES[:3], DAY_FIRST_DATES + INVALID_DATES
            ),
            "status_code": self.pick([1, 1, 1, 1, 2, 3], [0, 99, -1]),
            "created_date": self.pick(TIMESTAMPS),
            "kyc_verified": self.pick([True, False]),
        }

    def account(self, account_id):
        return {
            "customer_id": self.parent(self.customer_ids),
            "account_number": self.pick(
                [f"A{account_id}"], ["", " ", "A1 ", "a1", "A2", "9" * 21], 0.1
            ),
            "account_type": self.label(TYPES["accounts"]),
            "balance": self.pick(
                ["0", "0.05", "1234.50", "1000"], ["-0.01", "9999999999999.99"]
            ),
            "currency": self.label(["USD", "EUR"]),
            "status": self.label(STATUSES["accounts"]),
            "opened_date": self.pick(
                ["2023-12-31", "2024-01-01", "2026-03-31"], ["1900-01-01"]
            ),
        }

    def posting(self, reference):
        amounts = ["0.01", "49.99", "50", "50", "50", "5000", "5000.01"]
        return {
            "account_id": self.parent(self.account_ids),
            "transaction_type": self.label(["debit", "credit", "transfer"]),
            "amount": self.pick(amounts, ["0", "-5", "9999999999999.99"]),
            "currency": self.label(["USD", "EUR"]),
            "transaction_date": self.pick(TIMESTAMPS, odd_share=0.05),
            "description": self.pick(["Card payment", "WAGES"], TEXTS),
            "status": self.label(STATUSES["transactions"]),
            "reference_id": self.pick(
                [f"R{reference}"], ["", " ", " R1", "r1", "R2", "R" * 51]
            ),
        }

    def loan(self, loan_id):
        end_dates = [
            "29/03/2020",
            "30/03/2020",
            "29/02/2020",
            "01/06/2031",
            "01/01/2056",
        ]
        return {
            "id": loan_id,
            "customer_id": self.parent(self.customer_ids),
            "loan_type": self.label(TYPES["loans"]),
            "principal_amount": self.pick(
                ["300", "250000", "0.90", "7777.77"], ["0", "-20"]
            ),
            "outstanding_amount": self.pick(
                ["200", "450", "0.01", "249999.99"], ["0", "-1"]
            ),
            "interest_rate": self.pick(
                ["1", "8.5", "12", "30"], ["0", "0.99", "30.01", "999.99"]
            ),
            "start_date": self.pick(DAY_FIRST_DATES, INVALID_DATES),
            "end_date": self.pick(end_dates, INVALID_DATES),
            "status": self.label(STATUSES["loans"]),
        }

    def change(self, change_id, accounts):
        is_deleted = self.rng.random() < 0.15
        account = self.rng.choice(
            [accounts[3], accounts[3], *self.rng.sample(accounts, 3)]
        )
        state = account if self.rng.random() < 0.3 else self.account(account["id"])
        return {
            **(
                {}
                if is_deleted
                else {name: state[name] for name in state if name != "id"}
            ),
            "change_id": change_id,
            "changed_at": self.arrival(),
            "is_deleted": is_deleted,
            "account_id": self.rng.choice([account["id"]] * 8 + [777, 778, 999_999]),
        }

    def request(self, request_id):
        list_endpoints = [
            "list_customers",
            "list_accounts",
            "list_loans",
            *["list_transactions"] * 9,
        ]
        get_endpoints = ["get_customer", "get_account", "get_transaction", "get_loan"]
        amount_bounds = [
            "0",
            "0.01",
            "49.99",
            "50",
            "50.0",
            "4999.99",
            "5000",
            "5000.01",
            "9999999999999",
        ]

        def pick_optional(typical_values, edge_values=()):
            return (
                self.pick(typical_values, [*edge_values, ""], 0.1)
                if self.rng.random() < 0.4
                else None
            )

        return {
            "request_id": request_id,
            "endpoint": self.rng.choice(
                [*list_endpoints, *get_endpoints, "list_customers", "unknown"]
            ),
            "customer_id": self.parent(self.customer_ids),
            "account_id": self.parent(self.account_ids),
            "transaction_id": self.pick(range(30)),
            "loan_id": self.pick(range(30)),
            "status": pick_optional(["completed", "active", "pending"], ["COMPLETED"]),
            "kind": pick_optional(["debit", "credit"], ["other"]),
            "search_term": self.pick(SEARCH_TERMS, [""]),
            "from_date": pick_optional(RAW_TIMESTAMPS, INVALID_TIMESTAMPS),
            "to_date": pick_optional(RAW_TIMESTAMPS, INVALID_TIMESTAMPS),
            "min_amount": pick_optional(amount_bounds[:5], NUMBERS),
            "max_amount": pick_optional(amount_bounds[2:], NUMBERS),
            "page": self.pick(
                ["1", "2", "3", "7", " +12th", "40"], ["0", "-1", "next", "9" * 12]
            ),
            "page_limit": self.pick(
                ["1", "3", "7.5", "100"], ["0", "-5", "101", "all", "\t5"]
            ),
        }

    def csv_file(self, file_index):
        entity = self.rng.choice(list(RAW_SCHEMAS))
        columns = [
            name for name in RAW_SCHEMAS[entity].names if self.rng.random() < 0.8
        ]
        columns += self.rng.choice([[], ["branch"], ["id"], [""], ["ID"]])
        self.rng.shuffle(columns)
        value_pools = [
            NUMBERS,
            NUMBERS[:3],
            NUMBERS[4:6],
            TEXTS,
            ["True", "FALSE"],
            [""],
        ]
        value_pools += [
            RAW_TIMESTAMPS,
            RAW_TIMESTAMPS[1:3],
            RAW_TIMESTAMPS + INVALID_TIMESTAMPS,
        ]
        column_pools = self.rng.choices(value_pools, k=len(columns))
        for _ in range(10):
            text = ",".join(
                self.csv_field(self.rng.choice(pool)) for pool in column_pools
            )
            malformed = [
                "",
                text + ",",
                text + '"',
                '"a"b' + text,
                ' "a",' + text,
                text[:-3],
            ]
            yield {
                "file_name": f"file{file_index}.csv",
                "entity": entity,
                "header": ",".join(columns),
                "record_text": self.rng.choice([text] * 30 + malformed),
            }

    def csv_field(self, text):
        if '"' in text or "," in text or self.rng.random() < 0.3:
            return '"' + text.replace('"', '""') + '"'
        return text


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all landing tables. IDs are never null, and rows sharing an ID are identical."""
    generator = _EdgeCaseGenerator(seed)
    accounts = [
        {"id": account_id, **generator.account(account_id)}
        for account_id in generator.account_ids
    ]
    accounts[3]["account_number"] = "BUSY"
    transactions = [generator.posting(n) for n in range(1500)]
    messages = [
        generator.posting(generator.rng.randrange(1400, 1600)) for _ in range(400)
    ] + transactions[:40]
    records = [
        record for file_index in range(60) for record in generator.csv_file(file_index)
    ]
    return {
        "raw_customers": generator.delivered(
            [generator.customer(n) for n in generator.customer_ids]
        ),
        "raw_accounts": generator.delivered(accounts),
        "raw_transactions": generator.delivered(
            [
                {"id": n - 3 if n % 7 else LARGE_ID + n, **txn}
                for n, txn in enumerate(transactions)
            ]
        ),
        "raw_loans": [generator.loan(loan_id) for loan_id in range(-2, 150)],
        "transaction_feed": generator.delivered(
            [
                {"message_id": n, "received_at": generator.arrival(), **m}
                for n, m in enumerate(messages)
            ]
        ),
        "account_changes": generator.delivered(
            [generator.change(n, accounts) for n in range(250)]
        ),
        "portal_requests": [
            generator.request(request_id) for request_id in range(1500)
        ],
        "customer_deletions": [
            {"customer_id": customer_id, "requested_at": generator.arrival()}
            for customer_id in (2, 2, 3, LARGE_ID, 999_999, *range(20, 30))
        ],
        "csv_records": [{"record_id": n, **record} for n, record in enumerate(records)],
    }
