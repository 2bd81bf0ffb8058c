"""Definitions of the five marts and their export as a bundle of CSV tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.combine import lookup_join, union_all
from materia.sinks.files import read_csv, write_csv
from materia.workspace import run_with_metrics, run_concurrently_by_key


@dataclass(frozen=True)
class Mart:
    """A star schema table projected to `columns`, optionally filtered on a non-null `needs` column."""

    columns: tuple[str, ...]
    needs: str | None = None

    def of(self, source: DataFrame) -> DataFrame:
        filtered = source.filter(F.isnotnull(self.needs)) if self.needs else source
        return filtered.select(*self.columns)


OB_PRODUCTS = Mart(
    (
        "appl_no",
        "product_no",
        "trade_name",
        "active_ingredient",
        "strength",
        "dosage_form",
        "route",
        "marketing_status",
        "te_code",
        "reference_listed_drug_flag",
        "reference_standard_flag",
        "applicant_name",
        "appl_type",
        "appl_status",
        "first_approval_date",
    )
)
OB_PATENTS = Mart(
    (
        "appl_no",
        "product_no",
        "patent_no",
        "patent_expiration",
        "patent_use_code",
        "drug_substance_flag",
        "drug_product_flag",
        "delist_requested",
    ),
    needs="patent_expiration",
)
OB_EXCLUSIVITY = Mart(
    ("appl_no", "product_no", "exclusivity_code", "exclusivity_end_date"),
    needs="exclusivity_end_date",
)
PB_PRODUCTS = Mart(
    (
        "bla_number",
        "proper_name",
        "proprietary_name",
        "applicant",
        "dosage_form",
        "route",
        "strength",
        "is_reference_product_flag",
        "bla_approval_date",
    )
)
PB_BIOSIMILARS = Mart(
    (
        "bla_number",
        "biosimilar_proprietary_name",
        "biosimilar_proper_name",
        "reference_product_name",
        "interchangeability_flag",
        "licensure_date",
    ),
    needs="reference_product_name",
)


def with_application(products: DataFrame, applications: DataFrame) -> DataFrame:
    """Enrich every row of the product dimension with its application's attributes."""
    return lookup_join(products, applications.drop("last_update_date"), "appl_no")


def export_bundle(star_tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Overwrite the five marts in `out_dir`, given the star schema tables keyed by name.

    Returns each mart's row count as read back from CSV, and the number of source rows dropped.
    """
    products = with_application(
        star_tables["ob_dim_product"], star_tables["ob_dim_application"]
    )
    marts = {
        "ob_products": (OB_PRODUCTS, products),
        "ob_patents": (OB_PATENTS, star_tables["ob_fact_patent"]),
        "ob_exclusivity": (OB_EXCLUSIVITY, star_tables["ob_fact_exclusivity"]),
        "pb_products": (PB_PRODUCTS, star_tables["pb_dim_product"]),
        "pb_biosimilars": (PB_BIOSIMILARS, star_tables["pb_dim_biosimilar"]),
    }
    spark = products.sparkSession

    def export_mart(name: str) -> DataFrame:
        mart, source = marts[name]
        _, source_metrics = run_with_metrics(
            lambda df: write_csv(mart.of(df), out_dir, name), source, rows=F.count("*")
        )
        return read_csv(spark, out_dir, name, mart.of(source).schema).agg(
            F.lit(name).alias("mart_name"),
            F.count("*").alias("row_count"),
            (source_metrics["rows"] - F.count("*")).alias("dropped_rows"),
        )

    return union_all(run_concurrently_by_key(spark, export_mart, marts).values())
