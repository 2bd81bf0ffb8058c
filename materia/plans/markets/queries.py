"""Market analysis queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.markets import companies, competition, models, patents, protection
from materia.sources.tables import read_table, read_tables
from materia.workspace import new_run_folder


def _read_approved_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "drug_products", "drug_patents", "drug_exclusivities"
    )


def _read_holder_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "drug_products", "biologic_listings")


def loss_of_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each product's last patent or exclusivity ends."""
    return protection.compute_protection_end_dates(
        *_read_approved_tables(spark, data_dir)
    )


def patent_cliff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each applicant's protected portfolio loses protection per upcoming year."""
    return protection.build_cliff_calendar(*_read_approved_tables(spark, data_dir))


def off_patent_without_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first-generic opportunities: marketed innovator products with no protection or generic."""
    return protection.find_unprotected_without_generic(
        *_read_approved_tables(spark, data_dir)
    )


def generic_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return competitor counts and the time to first generic entry for each market."""
    return competition.summarize_markets(read_table(spark, data_dir, "drug_products"))


def therapeutic_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the therapeutically equivalent substitutes for each marketed product."""
    return competition.substitutes(read_table(spark, data_dir, "drug_products"))


def patents_in_force_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patents in force at the start of each month, and those starting or ending in it."""
    return patents.count_in_force_by_month(read_table(spark, data_dir, "drug_patents"))


def patent_expiry_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and by how much patent expiry dates were revised, which shifts generic entry."""
    return patents.find_expiry_revisions(read_table(spark, data_dir, "drug_patents"))


def patent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications into families connected by shared patents."""
    return patents.build_patent_families(read_table(spark, data_dir, "drug_patents"))


def approx_patent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per release and estimate per-release and cumulative patent counts."""
    path = f"{new_run_folder(spark, 'approx_patent_counts')}/sketches"
    summaries = patents.store_release_sketches(
        read_table(spark, data_dir, "drug_patents"), path
    )
    return patents.estimate_patent_counts(summaries)


def approx_patent_life_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of days until patent expiry, by release and claim kind."""
    return patents.estimate_remaining_life_quantiles(
        read_table(spark, data_dir, "drug_patents")
    )


def applicant_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's combined drug and biologic portfolio."""
    return companies.build_portfolios(*_read_holder_tables(spark, data_dir))


def applicant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company names that are spelling variants or divisions of the same company."""
    return companies.group_companies(read_table(spark, data_dir, "drug_products"))


def similar_applicant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names that are likely misspellings of each other."""
    return companies.find_likely_misspellings(*_read_holder_tables(spark, data_dir))


def discontinuation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a discontinuation model, and return the risk of each holdout product."""
    out_dir = new_run_folder(spark, "discontinuation_risk_model")
    return models.score_discontinuation_risk(
        read_table(spark, data_dir, "drug_products"), out_dir
    )


def generic_entry_lag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a generic entry lag model, and return its test predictions and forecasts."""
    out_dir = new_run_folder(spark, "generic_entry_lag_model")
    return models.forecast_generic_entry(generic_competition(spark, data_dir), out_dir)
