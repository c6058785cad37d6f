"""Generator for a small random warehouse of adversarial data that still satisfies the table constraints.

Values cluster around every rule boundary, ties and nulls are frequent, and one hot credit and one hot
customer account for a third of the rows. All data, including names and malformed lines, is synthetic.
"""

import random
from datetime import date, timedelta
from typing import Any

from loanloom.config import end_of_month
from tests.rows import Row

CREDIT_KEYS = [*range(-3, 150), 2**63 - 1, -(2**63)]
UNKNOWN_KEYS = [900, 901, 902]
HOT_KEY = 7
AMOUNTS = [
    "0",
    "-50.25",
    "0.01",
    "500",
    "1000",
    "1000",
    "1000",
    "99999.99",
    "100000",
    "500000",
    "2500000.50",
]
OVERDUE_DAYS = [-1, 0, 0, 0, 0, 0, 1, 30, 31, 60, 61, 90, 91, 400]
TEXTS = [
    "",
    " ",
    "new",
    "Ёлкина  Анна",
    " ёлкина\tанна ",
    "ЁЛКИНА\r\nАННА",
    'Залог: "склад"; тел.\n2',
    "залог :",
    ":",
    "a\\",
    "one\rtwo",
    "#1",
    '"',
    "null",
]
RANGE_TEXTS = [
    "empty",
    "EMPTY",
    "",
    "(,)",
    "[,]",
    "[-infinity,infinity]",
    "[infinity,)",
    "(,-infinity)",
    "[2026-08-01,)",
    "(2026-07-02,2026-07-31]",
    "[2026-07-03,2026-08-01)",
    "[2026-07-03,2026-07-03]",
    "[2026-07-03,2026-07-03)",
    "(2026-07-03,2026-07-04)",
    "[2026-07-04,2026-07-03]",
    "[2026-07-03, 2026-08-01)",
    "[2026-7-3,)",
    "[2024-02-29,)",
    "[2026-02-29,)",
    "[1900-02-29,)",
    "[2000-02-29,)",
    "[2026-04-31,)",
    "[0000-01-01,)",
    "[0001-01-01,9999-12-31)",
    "[2026-08-01,)\n",
    "2026-08-01",
]
EDGE_CASE_NUMBERS = [
    "",
    " 12 ",
    "\t12",
    "-0",
    "+1",
    "1,5",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "١٢",
    "12\n",
    "007",
    "9" * 10,
    "9" * 17,
    "9" * 19,
]


def generate_adversarial_tables(seed: int) -> dict[str, list[Row]]:
    generator = _RandomRowGenerator(seed)
    credits = [generator.credit(key) for key in CREDIT_KEYS]
    credits[CREDIT_KEYS.index(HOT_KEY)] |= {
        "product_id": 1200,
        "disb_date": "2025-07-01",
        "close_date": None,
    }
    return {
        "credits": credits,
        "credit_states": generator.with_copies(
            [generator.state(state_id) for state_id in range(2500)]
        ),
        "officer_history": generator.with_copies(
            [generator.assignment() for _ in range(600)]
        ),
        "bank_users": [
            {"hub_id": user_id, "fullname": generator.any_of(TEXTS)}
            for user_id in range(-1, 5)
        ],
        "payment_schedule": generator.with_copies(
            [generator.instalment() for _ in range(700)]
        ),
        "reserves": generator.with_copies([generator.reserve() for _ in range(1500)]),
        "state_export": [generator.line(line_id) for line_id in range(800)],
        "credit_changes": generator.with_copies(
            [generator.change(change_id, credits) for change_id in range(150)]
        ),
    }


class _RandomRowGenerator(random.Random):
    def or_null(self, value: Any, null_probability: float = 0.08) -> Any:
        return None if self.random() < null_probability else value

    def any_of(self, values: list | range) -> Any:
        return self.or_null(self.choice(values))

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def key(self) -> int:
        return (
            HOT_KEY
            if self.random() < 1 / 3
            else self.choice(CREDIT_KEYS[3:] + UNKNOWN_KEYS)
        )

    def day(self) -> date:
        month_end = end_of_month(
            date(2025, 6, 30), self.choice([-14, -12, -2, -1, *range(14)])
        )
        return month_end + timedelta(
            days=self.choice([-15, -14, -1, 0, 0, 1, 1, 2, 7, 8, 15, 16])
        )

    def some_days_after(self, day: date) -> date:
        return day + timedelta(
            days=self.choice([-3, 0, 1, 1, 7, 15, 29, 30, 31, 60, 61, 92, 200, 500])
        )

    def credit(self, key: int) -> Row:
        customer_key = HOT_KEY if self.random() < 1 / 3 else self.randrange(60)
        disb_date = self.day()
        return {
            "credit_hub_id": key,
            "credit_id": ~key,
            "customer_hub_id": self.or_null(customer_key),
            "customer_id": self.or_null(customer_key + self.choice([0, 0, 0, 1]), 0.2),
            "product_id": self.any_of(
                [1200, 1200, 1200, 1201, 1201, 1205, self.randrange(1200, 1300)]
            ),
            "disbursed_summ_lcy": self.any_of(AMOUNTS),
            "approved_period": self.any_of([-1, 0, 1, 1, 2, 3, 12, 600, 601]),
            "disb_date": self.or_null(disb_date),
            "close_date": self.or_null(self.some_days_after(disb_date), 0.3),
            "officer_fullname": self.any_of(TEXTS),
            "branch_id": self.any_of([0, 1, 2]),
            "office_id": self.any_of([101, 102, 103]),
        }

    def number_of(self, key: int) -> int:
        return ~key if self.random() < 0.8 else ~self.key()

    def state(self, state_id: int) -> Row:
        key, start = self.key(), self.day()
        load_date = start + timedelta(days=self.choice([-1, 1, 3, 4, 4, 70]))
        return {
            "state_id": state_id,
            "credit_hub_id": key,
            "credit_id": self.number_of(key),
            "valid_from": self.or_null(start, 0.03),
            "valid_to": self.or_null(
                "9999-12-31" if self.random() < 0.01 else self.some_days_after(start),
                0.03,
            ),
            "som_balance": self.any_of(AMOUNTS),
            "percents_som": self.any_of(AMOUNTS),
            "overdue_days": self.any_of(OVERDUE_DAYS),
            "overdue_mainsumm_days": self.any_of(OVERDUE_DAYS),
            "loaded_at": f"{load_date} {self.choice(['00:00:00', '23:59:59.999999'])}",
        }

    def assignment(self) -> Row:
        start = self.day()
        return {
            "hub_id": self.key(),
            "user_hub_id": self.any_of(range(-1, 6)),
            "start_date": self.or_null(start),
            "end_date": self.or_null(
                "9999-12-31" if self.random() < 0.01 else self.some_days_after(start),
                0.15,
            ),
            "officer_type_id": self.any_of([1, 2, 5, 6]),
        }

    def instalment(self) -> Row:
        amounts = {
            "main_summ": self.any_of(AMOUNTS),
            "percents_summ": self.any_of(AMOUNTS),
        }
        return {
            "hub_id": self.key(),
            "pay_date": self.or_null(self.some_days_after(self.day()), 0.15),
        } | amounts

    def reserve(self) -> Row:
        key = self.key()
        return {
            "credit_hub_id": self.or_null(key),
            "credit_id": self.number_of(key),
            "end_month": self.day(),
            "reserve_type_id": self.any_of(range(8)),
            "reserve_type_name": self.any_of(TEXTS),
            "reserve_summ_n": self.any_of(AMOUNTS),
            "percents_reserve_summn": self.any_of(AMOUNTS),
            "reserve_reason": self.any_of(TEXTS),
        }

    def line(self, line_id: int) -> Row:
        state_id = self.randrange(2400, 2600)
        fields = [
            str(state_id),
            "5",
            "6",
            self.choice(RANGE_TEXTS),
            self.choice(AMOUNTS),
            "",
            "3",
            "-1",
        ]
        if self.random() < 0.4:
            fields[self.choice([0, 1, 2, 4, 5, 6, 7])] = self.choice(
                [*EDGE_CASE_NUMBERS, "state_id", " state_id "]
            )
        text = self.choice([";", ";", " ; "]).join(
            fields[: self.choice([8] * 10 + [0, 7])]
        )
        return {
            "line_id": line_id,
            "file_name": self.choice(["a.csv", "A.csv", "a.csv "]),
            "exported_at": self.choice(["2026-08-02", "2026-08-03", "2020-01-01"]),
            "raw_line": self.or_null(
                text + self.choice([""] * 20 + [";", " " * 5000]), 0.02
            ),
        }

    def change(self, change_id: int, credits: list[Row]) -> Row:
        after_image = (
            self.choice(credits) if self.random() < 0.2 else self.credit(self.key())
        )
        op = self.choice(["I", "U", "U", "U", "D", "D", "u", "?", ""])
        return {
            "change_id": change_id,
            "op": op,
            "changed_at": self.choice(["2026-08-01", "2026-08-02"]),
        } | after_image
