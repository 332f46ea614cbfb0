"""DataFrame transformations between warehouse layers. This module does not read or write tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paystrata import schemas
from paystrata.functions.measures import is_success
from paystrata.functions.money import FIXED_RATES, Rates, to_roubles
from paystrata.functions.times import to_date, month_key, truncate_to_seconds
from paystrata.operators.keyed import with_match_flag, all_not_null
from paystrata.operators.sizing import shuffled_if_many, get_rows_per_task
from paystrata.quality.constraints import (
    WIDE_RULES,
    flag_rule_violations,
    flag_unknown_keys,
    filter_valid_rows,
)


def with_date_and_roubles(payments: DataFrame, rates: Rates = FIXED_RATES) -> DataFrame:
    """Add ``tx_date``, ``tx_month`` and ``amount_rub``."""
    tx_date = to_date(col("tx_ts"))
    amount_rub = to_roubles(col("amount"), col("currency"), rates)
    return payments.withColumns(
        {"tx_date": tx_date, "tx_month": month_key(tx_date), "amount_rub": amount_rub}
    )


def to_facts(staged: DataFrame, rates: Rates = FIXED_RATES) -> DataFrame:
    """Convert staged payments to the fact table schema, dropping the staging load timestamp."""
    return with_date_and_roubles(staged, rates).select(*schemas.FACT, "tx_month")


class Star(NamedTuple):
    """A star schema of payment facts and their client and merchant dimensions."""

    facts: DataFrame
    clients: DataFrame
    merchants: DataFrame

    def with_facts(self, facts: DataFrame) -> "Star":
        return self._replace(facts=facts)

    def is_large(self) -> bool:
        """Return whether both the clients and the facts exceed the row limit for an in-memory hash table."""
        return all(
            df.count() > get_rows_per_task(df.sparkSession)
            for df in (self.clients, self.facts)
        )

    def without_orphans(self) -> "Star":
        """Drop payments that violate the fact table's foreign key constraints."""
        return self.with_facts(
            flag_unknown_keys(*self).filter(col("reason").isNull()).drop("reason")
        )

    def without_unknown_merchants(self) -> "Star":
        """Drop payments with an unknown merchant. Replaces ``without_orphans`` when a later join drops unknown clients."""
        flagged = with_match_flag(self.facts, self.merchants, ["merchant_id"], "_known")
        return self.with_facts(
            flagged.filter(col("_known") | ~all_not_null("merchant_id")).drop("_known")
        )

    def accepted_and_joined(self) -> DataFrame:
        """Equivalent to ``without_orphans().joined(keep_unmatched=True)``, but joins each dimension only once."""
        clients = self.clients.selectExpr(
            "client_id", "city", "segment", "true AS _client"
        )
        merchants = self.merchants.selectExpr(
            "merchant_id", "category", "true AS _merchant"
        )
        return (
            self.facts.join(clients, "client_id", "left")
            .join(merchants, "merchant_id", "left")
            .filter(
                (col("_client") | ~all_not_null("client_id"))
                & (col("_merchant") | ~all_not_null("merchant_id"))
            )
            .drop("_client", "_merchant")
        )

    def joined_to_clients(self, how: str = "inner") -> DataFrame:
        """Join payments to the client dimension to add ``city`` and ``segment``."""
        return self.facts.join(
            self.clients.select("client_id", "city", "segment"), "client_id", how
        )

    def joined(self, keep_unmatched: bool = False) -> DataFrame:
        """Join payments to both dimensions to add ``city``, ``segment`` and ``category``.

        Rows with a null or unknown join key are dropped, or kept with null attributes if ``keep_unmatched`` is set.
        """
        how = "left" if keep_unmatched else "inner"
        return self.joined_to_clients(how).join(
            self.merchants.select("merchant_id", "category"), "merchant_id", how
        )

    def categorised(self) -> DataFrame:
        """Join payments to merchants with a non-null ``category``, without filtering on the client."""
        categories = self.merchants.select("merchant_id", "category").filter(
            col("category").isNotNull()
        )
        return self.facts.join(categories, "merchant_id")

    def paid_pairs(self) -> DataFrame:
        """Return the distinct client-merchant pairs with a successful payment, excluding unknown keys."""
        pairs = (
            self.facts.filter(is_success())
            .select("client_id", "merchant_id")
            .distinct()
        )
        clients, merchants = map(shuffled_if_many, (self.clients, self.merchants))
        return (
            Star(pairs, clients, merchants).joined().select("client_id", "merchant_id")
        )

    def wide(self) -> DataFrame:
        """Return the valid rows for the wide table."""
        return to_wide(self.joined())

    def wide_candidates(self) -> DataFrame:
        """Return all payments in the wide table schema, with a rejection ``reason`` for rows that fail validation."""
        return _select_wide_columns(
            flag_rule_violations(self.joined(keep_unmatched=True), WIDE_RULES), "reason"
        )


def to_wide(joined: DataFrame) -> DataFrame:
    """Convert payments enriched with city, segment and category to the wide table schema, dropping invalid rows."""
    return _select_wide_columns(filter_valid_rows(joined, WIDE_RULES))


def _select_wide_columns(joined: DataFrame, *extra_cols: str) -> DataFrame:
    return joined.withColumn("tx_ts", truncate_to_seconds(col("tx_ts"))).select(
        *schemas.WIDE, "tx_month", *extra_cols
    )
