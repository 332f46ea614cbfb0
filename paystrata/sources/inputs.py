"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystrata.schemas import INPUTS


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUTS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def staged(self) -> DataFrame:
        return self.read("transactions_raw")

    @property
    def resent(self) -> DataFrame:
        return self.read("transactions_resent")

    @property
    def incoming(self) -> DataFrame:
        return self.read("incoming_payments")

    @property
    def messages(self) -> DataFrame:
        return self.read("payment_messages")

    @property
    def clients(self) -> DataFrame:
        return self.read("dim_client")

    @property
    def merchants(self) -> DataFrame:
        return self.read("dim_merchant")

    @property
    def client_exports(self) -> DataFrame:
        return self.read("client_exports")

    @property
    def merchant_exports(self) -> DataFrame:
        return self.read("merchant_exports")

    @property
    def market_rates(self) -> DataFrame:
        return self.read("fx_rates")
