"""A small edge-case dataset with many nulls, ties, duplicates, skewed keys and boundary values.

All values are synthetic, and the malformed ones are intentional.
"""

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from paylake import domain

_BASE_TIMESTAMPS = (
    datetime(2024, 10, 6, 2, 15),  # Nonexistent local time in Sydney (DST gap).
    datetime(2025, 4, 6, 2, 15),  # Ambiguous local time in Sydney (DST overlap).
    datetime(2025, 3, 31, 23, 50),
    datetime(2025, 5, 30, 23, 59),
    datetime(2025, 6, 30, 23, 30),
)
_OUTLIER_TIMESTAMPS = (
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2031, 2, 3, 4, 5, 6),
)
_OFFSET_SECONDS = (
    0,
    0,
    1e-6,
    1.5,
    5,
    5.000001,
    60,
    60.000001,
    600,
    600.000001,
    1800,
    3600.000001,
)
_LOAD_TIMESTAMPS = (
    datetime(2024, 10, 6, 2, 15),
    datetime(2025, 4, 1),
    datetime(2025, 5, 31, 23, 59, 59),
    datetime(2025, 6, 1),
    datetime(2025, 7, 3),
    datetime(2025, 8, 1),
)
_COUNTRIES = ("AU", "AU", "US", "UK")
_DIRTY_COUNTRIES = (" gb ", "", "  ", "México", "au\t")
_BANKS = ("Alder Bank", "Crédit Érable")
_DIRTY_BANKS = (" alder bank ", "", "Credit Erable", "Alder Bank " * 80)


class _RowGenerator:
    def __init__(self, seed):
        self.random = Random(seed)

    def pick(self, typical, edge_cases=()):
        """Return a typical value 90% of the time, otherwise an edge case or null."""
        return self.random.choice(
            typical if self.random.random() < 0.9 else (None, *edge_cases)
        )

    def number(self, count):
        """Return an integer below ``count``, skewed to 0 about a third of the time."""
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(count)

    def text_id(self, prefix, count):
        valid_id = f"{prefix}-{self.number(count)}"
        return self.pick([valid_id], (valid_id.lower(), f" {valid_id}", "", "0"))

    def customer_id(self, count):
        return self.pick([self.number(count)], (2**40, -1))

    def time(self):
        timestamp = self.random.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=self.random.choice(_OFFSET_SECONDS)
        )
        return self.pick([timestamp], _OUTLIER_TIMESTAMPS)

    def customer(self):
        return {
            "customer_id": self.customer_id(50),
            "customer_age": self.pick((18, 40, 100), (17, 101, 2**40)),
            "customer_country": self.pick(_COUNTRIES, _DIRTY_COUNTRIES),
            "primary_payment_method": self.pick(
                domain.PAYMENT_METHODS, (" ", " paypal", "cash")
            ),
            "account_status": self.pick(
                ("ACTIVE", "ACTIVE", "CLOSED"), (" active", "", "frozen")
            ),
            "risk_score": self.pick((100, 700, 701, 850), (99, 851, -(2**40))),
            "uses_twofactor_auth": self.pick((True, True, False)),
            "account_created_date": self.pick((date(2024, 1, 31), date(2025, 4, 30))),
            "customer_bank_name": self.pick(_BANKS, _DIRTY_BANKS),
            "load_timestamp": self.pick(_LOAD_TIMESTAMPS),
        }

    def merchant(self):
        return {
            "merchant_id": self.text_id("MER", 40),
            "merchant_name": self.pick(
                ("Cafe", "Лавка"), (" a \t\n\x0b b\xa0c ", "￮", "😀")
            ),
            "merchant_country": self.pick(_COUNTRIES, _DIRTY_COUNTRIES),
            "merchant_category_code": self.pick((5000, 5999), (4999, 6000, 2**40)),
            "processing_tier": self.pick(domain.PROCESSING_TIERS, ("gold", " basic")),
            "merchant_account_status": self.pick(
                domain.MERCHANT_STATUSES, ("active ", "ACTIVE\t")
            ),
            "merchant_risk_level": self.pick(
                domain.MERCHANT_RISK_LEVELS, ("low", "extreme")
            ),
            "merchant_bank_name": self.pick(_BANKS, _DIRTY_BANKS),
            "registration_date": self.pick([date(2023, 5, 1)]),
            "load_timestamp": self.pick(_LOAD_TIMESTAMPS),
        }

    def payment(self):
        edge_amounts = (
            0.0,
            -5.0,
            float("nan"),
            float("inf"),
            float("-inf"),
            0.001,
            1.005,
            9.87e9,
        )
        statuses = ("APPROVED", "APPROVED", "APPROVED", *domain.STATUSES)
        return {
            "transaction_id": self.text_id("TXN", 1500),
            "merchant_id": self.text_id("MER", 45),
            "customer_id": self.customer_id(60),
            "transaction_date": self.time(),
            "amount_usd": self.pick((0.1, 25.5), edge_amounts),
            "currency": self.pick(
                ("AUD", "EUR"), ("usd", "U.S.D", "JPY\t", "Gbp", "CAD", "BTC")
            ),
            "payment_type": self.pick(
                ("PAYPAL", "DEBIT_CARD"), ("APPLE - PAY", "paypal", "")
            ),
            "transaction_status": self.pick(
                statuses, (" approved ", "APPROVED\t", "PENDING")
            ),
            "bank_name": self.pick(_BANKS, _DIRTY_BANKS),
            "load_timestamp": self.pick(_LOAD_TIMESTAMPS),
        }

    def log(self):
        messages = (
            None,
            "No error message",
            " Timeout after 30 s ",
            "Code 51\nat step 7",
        )
        return {
            "log_id": self.text_id("LOG", 3000),
            "transaction_id": self.text_id("TXN", 1600),
            "event_time": self.time(),
            "event_type": self.pick(domain.EVENT_TYPES, (" error ", "retry", "")),
            "error_code": self.pick(
                (None, "TIMEOUT", "NO_FUNDS"), ("none", " ", " timeout")
            ),
            "error_message": self.pick(
                messages, ("", "no error message", "\n", "é 12 " * 2000)
            ),
            "system_component": self.pick(("GATEWAY", "ROUTING"), ("", " gateway ")),
            "load_timestamp": self.pick(_LOAD_TIMESTAMPS),
        }

    def intake(self):
        numbers = (
            "17.5",
            "17.49",
            "+41",
            " 100.4 ",
            "850.5",
            "300",
            "-2.5",
            "9" * 18 + ".5",
        )
        edge_numbers = (
            "1,200",
            "n/a",
            "9" * 19,
            "41\n",
            "41.",
            ".5",
            "４２",
            "1e2",
            "",
        )
        edge_dates = (
            "2023-02-30",
            "2023-2-3",
            "2023",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
        )
        return self.customer() | {
            "customer_age": self.pick(numbers, edge_numbers),
            "risk_score": self.pick(numbers, edge_numbers),
            "uses_twofactor_auth": self.pick(
                ("Y", "0", " On ", "FALSE"), ("maybe", "y\t", "")
            ),
            "account_created_date": self.pick(
                ("2024-02-29", " 2021-07-16 "), edge_dates
            ),
        }

    def quote(self):
        day = self.random.choice(_BASE_TIMESTAMPS).date() + timedelta(
            self.random.randrange(-40, 3)
        )
        return {
            "currency": self.pick(("EUR", "USD"), (" eur ", "BTC", "JPY")),
            "quote_date": self.pick([day]),
            "rate_to_aud": self.pick(
                [Decimal(self.random.randrange(10**7)) / 10**6], [Decimal(0)]
            ),
            "load_timestamp": self.pick(_LOAD_TIMESTAMPS),
        }

    def feed_line(self, line_id):
        """Generate a payment as a CSV line, corrupting one character half of the time."""
        buffer = io.StringIO()
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(list(self.payment().values())[:-1])
        line = buffer.getvalue().removesuffix("\r\n")
        if self.random.random() < 0.5:
            position = self.random.randrange(len(line))
            line = (
                line[:position] + self.random.choice(',"9 .-\n') + line[position + 1 :]
            )
        return {
            "line_id": line_id,
            "file_name": "a",
            "received_at": _LOAD_TIMESTAMPS[0],
            "raw_line": line,
        }

    def many(self, row_factory, count):
        """Generate ``count`` rows, plus 10% exact duplicates and 10% with a resampled load time."""
        rows = [row_factory() for _ in range(count)]
        duplicates = self.random.sample(rows, count // 10)
        reloaded = [
            row | {"load_timestamp": self.pick(_LOAD_TIMESTAMPS)}
            for row in rows[: count // 10]
        ]
        return rows + duplicates + reloaded


def generate_edge_case_inputs(seed=0):
    """Return the generated rows, keyed by input table name."""
    generator = _RowGenerator(seed)
    return {
        "bronze_customer": generator.many(generator.customer, 300),
        "bronze_merchant": generator.many(generator.merchant, 200),
        "bronze_transaction": generator.many(generator.payment, 3000),
        "bronze_log": generator.many(generator.log, 5000),
        "manual_transaction": generator.many(generator.payment, 300),
        "customer_intake": generator.many(generator.intake, 600),
        "transaction_feed": list(map(generator.feed_line, range(1000))),
        "fx_quote": generator.many(generator.quote, 200),
    }
