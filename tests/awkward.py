"""Small input tables covering the edge cases that the schemas allow. All data is synthetic.

The data is skewed towards one client, one merchant and one group of identical payments. Ids are
negative, zero and beyond 32 bits, every nullable column has nulls, and timestamps tie, land on window
boundaries and fall in the hour that daylight saving skips.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from paystrata.schemas import PAYMENT
from tests.rows import write_inputs

CLIENT_IDS = [-2, 0, *range(1, 37), 2**40]
MERCHANT_IDS = [-1, 0, *range(1, 22), 2**35]
UNKNOWN_IDS = [901, 902, 903]
NAMES = [
    "Анна Лис",
    "АННА  ЛИС ",
    "Пётр Ёж",
    "пётр ёж",
    "Ira O'Kay",
    "",
    *[f"Имя {number}" for number in range(25)],
]
CITIES = ["Озёрск", "Озёрск", "озёрск", "Озёрск", "Порт", "Порт ", ""]
CATEGORIES = ["Книги", "Цветы", "Связь", "книги", ""]
AMOUNTS = ["10.00", "10.01", "10.01", "99.99", "0.00", "-10.01", "250.55", "7000.00"]
CURRENCIES = ["RUB"] * 5 + ["USD", "EUR", "usd", "EUR ", "", "CNY"]
STATUSES = (
    ["success"] * 9
    + ["declined"] * 5
    + ["reversed", "Success", "", 'error: "a, b"\nc\r\nd\re\\', " \\N "]
)
BASE_TIMESTAMPS = [
    datetime(2025, 12, 31, 23, 30),
    datetime(2026, 3, 8, 1, 50),
    datetime(2026, 7, 20, 12),
    datetime(2026, 8, 24, 23, 50),
    datetime(2026, 9, 7, 23, 30),
    datetime(2026, 9, 30, 23, 50),
    datetime(2026, 10, 2, 23, 30),
    datetime(2026, 10, 7, 9),
    datetime(2026, 10, 10, 23, 50),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 10, 20, 30, 40, 60, 24 * 60, 24 * 60 + 10)
]
JITTER = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 500_000)]
DELAYS = [timedelta(hours=hours) for hours in (1, 1, 1, 1, -30, 72, 24 * 9)]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, choices, null_rate: float = 0.04):
        return None if self.random.random() < null_rate else self.random.choice(choices)

    def member(self, ids: list[int]):
        return 7 if self.random.random() < 0.3 else self.pick([*ids, *UNKNOWN_IDS])

    def moment(self) -> datetime:
        return (
            self.pick(BASE_TIMESTAMPS, 0)
            + self.pick(TIME_OFFSETS, 0)
            + self.pick(JITTER, 0)
        )

    def payment(self) -> tuple:
        if self.random.random() < 0.1:
            return (7, 7, "10.00", None, "success", datetime(2026, 3, 8, 2, 30))
        amount = "9999999999.99" if self.random.random() < 0.005 else self.pick(AMOUNTS)
        keys = self.member(CLIENT_IDS), self.member(MERCHANT_IDS)
        return (
            *keys,
            amount,
            self.pick(CURRENCIES),
            self.pick(STATUSES),
            self.pick([self.moment()]),
        )

    def client(self) -> tuple:
        registration_dates = [date(2025, 12, 1), date(2026, 3, 31), date(2026, 9, 15)]
        return (
            self.pick(NAMES),
            self.pick(CITIES),
            self.pick(["mass", "vip"]),
            self.pick(registration_dates),
        )

    def merchant(self) -> tuple:
        return self.pick(['Лавка "Ё", филиал', "Shop", ""]), self.pick(CATEGORIES, 0.1)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def staged(self, count: int) -> list[tuple]:
        """Generate staging rows whose ids start below zero, have gaps and mostly increase with load time."""
        payments = [self.payment() for _ in range(count)]
        arrivals = [
            (row, (row[-1] or self.moment()) + self.pick(DELAYS, 0)) for row in payments
        ]
        arrivals.sort(
            key=lambda pair: pair[1]
            - self.pick([timedelta(0)] * 9 + [timedelta(days=6)], 0)
        )
        ids = [
            -3,
            0,
            *sorted(
                self.random.sample(range(2**33, 2**33 + count * 5 // 4), count - 2)
            ),
        ]
        return [
            (tx_id, *row, self.pick([loaded_at]))
            for tx_id, (row, loaded_at) in zip(ids, arrivals)
        ]

    def resent(self, staged: list[tuple], count: int) -> list[tuple]:
        records = []
        originals = self.random.sample(staged, count // 2)
        for resend_id in range(count):
            tx_id, *values, loaded_at = self.random.choice(originals)
            resent_values = self.pick(
                [values, self.payment(), [*values[:4], "reversed", values[5]]], 0
            )
            resent_at = loaded_at and loaded_at + self.pick(
                [timedelta(0), *DELAYS], 0
            ) + self.pick(JITTER, 0)
            records.append(
                (
                    resend_id,
                    self.pick([tx_id] * 9 + [tx_id % 7 + 1], 0),
                    *resent_values,
                    resent_at,
                )
            )
        return self.with_copies(records)

    def exports(self, ids: list[int], generate_attributes, count: int) -> list[tuple]:
        """Generate dimension exports in which many records are no-op updates. One unknown id is never exported."""
        hot_key_attributes = [generate_attributes() for _ in range(2)]
        keys = [self.member(ids) for _ in range(count)]
        return self.with_copies(
            [
                (
                    export_id,
                    key,
                    *(
                        self.pick(hot_key_attributes, 0)
                        if key == 7
                        else generate_attributes()
                    ),
                    self.pick([self.moment()]),
                )
                for export_id, key in enumerate(keys)
                if key != UNKNOWN_IDS[-1]
            ]
        )

    def payload(self) -> str | None:
        fields = dict(zip(PAYMENT, self.payment()))
        fields |= self.pick(
            [{}] * 6
            + [{"amount": "1,5"}, {"client_id": "12"}, {"extra": {"status": 1}}],
            0,
        )
        text = json.dumps(fields, default=datetime.isoformat, ensure_ascii=False)
        return self.pick([text] * 12 + [text[:-9], text + "}", "[]", ""])

    def market_rates(self) -> list[tuple]:
        rates = ["81.0005", "90.5050", "101.2345", "12.5000"]
        return [
            (
                rate_id,
                self.moment().date() + timedelta(days=1),
                self.pick(CURRENCIES, 0),
                self.pick(rates, 0.2),
            )
            for rate_id in range(80)
        ]


def write_tables(output_dir: Path, seed: int = 1) -> None:
    generator = EdgeCaseGenerator(seed)
    staged = generator.staged(1500)
    batch_times = [datetime(2026, 10, day, 5) for day in (12, 13, 14, 15)]
    write_inputs(
        output_dir,
        transactions_raw=staged,
        transactions_resent=generator.resent(staged, 240),
        incoming_payments=generator.with_copies(
            [(generator.pick(batch_times, 0), *generator.payment()) for _ in range(300)]
        ),
        payment_messages=generator.with_copies(
            [
                (message_id, generator.moment(), generator.payload())
                for message_id in range(-2, 300)
            ]
        ),
        dim_client=[(client_id, *generator.client()) for client_id in CLIENT_IDS],
        dim_merchant=[
            (merchant_id, *generator.merchant()) for merchant_id in MERCHANT_IDS
        ],
        client_exports=generator.exports(CLIENT_IDS, generator.client, 150),
        merchant_exports=generator.exports(MERCHANT_IDS, generator.merchant, 80),
        fx_rates=generator.market_rates(),
    )
