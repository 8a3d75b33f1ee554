"""Access to a folder of input tables and the derived frames most jobs start from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carecost.operators import cleaning, pricing
from carecost.sources.tables import read_code_list, read_services, read_table, table_path


class Inputs:
    """The project's tables in one folder (``<base_dir>/<name>.parquet``), plus the cleaned
    service rows and the street and code price table built from them. Every property
    returns a new lazy frame; nothing is cached or collected. ``extract`` names the table of
    service rows, for example that of another year."""

    def __init__(self, spark: SparkSession, base_dir: str, extract: str = "provider_services"):
        self.spark = spark
        self.base_dir = base_dir
        self.extract = extract

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def services(self) -> DataFrame:
        return self.table(self.extract)

    @property
    def code_list(self) -> DataFrame:
        return self.table("code_list")

    @property
    def price_files(self) -> list[str]:
        """The files that the price table is built from."""
        return [table_path(self.base_dir, self.extract), table_path(self.base_dir, "code_list")]

    @property
    def catalog(self) -> DataFrame:
        return self.table("code_catalog").select("HCPC", "long_description", "short_description")

    @property
    def responses(self) -> DataFrame:
        return self.table("model_responses")

    @property
    def requests(self) -> DataFrame:
        return self.table("price_requests")

    @property
    def code_lines(self) -> DataFrame:
        return self.table("code_lines").select("line_no", "value")

    @property
    def abbreviations(self) -> DataFrame:
        return self.table("abbreviations").select("abbr", "expansion")

    @property
    def address_points(self) -> DataFrame:
        return self.table("address_points")

    @property
    def zip_centroids(self) -> DataFrame:
        return self.table("zip_centroids")

    @property
    def typed(self) -> DataFrame:
        """Typed service rows, nothing dropped."""
        return cleaning.typed_services(self.services)

    @property
    def located(self) -> DataFrame:
        """Complete rows with cleaned ZIPs; listed codes not yet dropped."""
        return cleaning.clean_zips(cleaning.drop_incomplete(self.typed))

    @property
    def kept(self) -> DataFrame:
        """The rows the price table aggregates: located rows without listed codes."""
        return cleaning.filter_codes(self.located, self.code_list)

    def kept_with(self, carry: dict[str, str]) -> DataFrame:
        """:attr:`kept` with further source columns, given as output name to source name."""
        typed = cleaning.typed_services(self.services, carry=carry)
        return cleaning.filter_codes(cleaning.clean_zips(cleaning.drop_incomplete(typed)), self.code_list)

    @property
    def price_stats(self) -> DataFrame:
        """The street and code price table, computed (not read from storage)."""
        return pricing.street_code_stats(self.kept)


class RawFiles(Inputs):
    """Service rows and code list read from raw CSV files instead of a folder of tables.

    ``services_path`` is a headed CSV file or a folder of them, taken in name order.
    ``code_list_path`` ends in ``.csv`` as well. Rows are numbered in file order once, when the
    services are first used.
    """

    def __init__(self, spark: SparkSession, services_path: str, code_list_path: str):
        super().__init__(spark, services_path)
        self.code_list_path = code_list_path

    @cached_property
    def services(self) -> DataFrame:
        return read_services(self.spark, self.base_dir, fmt="csv")

    @property
    def code_list(self) -> DataFrame:
        return read_code_list(self.spark, self.code_list_path)

    @property
    def price_files(self) -> list[str]:
        return [self.base_dir, self.code_list_path]
