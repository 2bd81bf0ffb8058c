"""Link biosimilars to the licence of their reference product, which listings give only by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.text import applicable
from materia.operators.cells import clean_cells, parse_dates
from materia.operators.combine import lookup_join
from materia.operators.ordering import top_n_per_key
from materia.workspace import checkpoint

NAME_KEY = ["name_kind", "reference_name"]


def _filter_licensed_rows(listings: DataFrame) -> DataFrame:
    return clean_cells(listings).filter(F.isnotnull("bla_number"))


def _get_name_usage(listings: DataFrame) -> DataFrame:
    """Return one row per licence and name, with flags for how the licence uses the name.

    `cites` marks a reference product name and `bears` marks the licence's own. Both can be true.
    """
    name_cols = ("proprietary_name", "proper_name")
    name_cols += tuple(f"ref_product_{name}" for name in name_cols)
    normalized = _filter_licensed_rows(listings).withColumns(
        {name: applicable(F.upper(name)) for name in name_cols}
    )

    def build_usage(kind: str, column: str, is_reference: bool) -> Column:
        return F.struct(
            F.lit(kind).alias("name_kind"),
            F.col(column).alias("reference_name"),
            F.lit(is_reference).alias("cites"),
        )

    def build_reference_usage(kind: str) -> Column:
        column = f"ref_product_{kind}_name"
        return F.when(F.isnotnull(column), F.array(build_usage(kind, column, True)))

    own_name_usage = F.array(
        build_usage("proprietary", "proprietary_name", False),
        build_usage("proper", "proper_name", False),
    )
    return (
        normalized.select(
            "bla_number",
            F.inline(
                F.coalesce(
                    build_reference_usage("proprietary"),
                    build_reference_usage("proper"),
                    own_name_usage,
                )
            ),
        )
        .filter(F.isnotnull("reference_name"))
        .groupBy(*NAME_KEY, "bla_number")
        .agg(
            F.bool_or("cites").alias("cites"), F.bool_or(~F.col("cites")).alias("bears")
        )
    )


def resolve_reference_links(listings: DataFrame) -> DataFrame:
    """Return the candidate count and lowest candidate BLA number for each name a biosimilar cites.

    Candidates are the other licences listed under that name. Each name is pre-aggregated to its
    licence count and two lowest BLA numbers, which is enough to exclude self-matches without a
    many-to-many join.
    """
    name_usage = checkpoint(_get_name_usage(listings))
    candidates = name_usage.filter("bears")
    top_candidates = top_n_per_key(
        candidates, NAME_KEY, ["bla_number"], count=2
    ).groupBy(*NAME_KEY)
    name_lookup = top_candidates.agg(
        F.sort_array(F.collect_list("bla_number")).alias("smallest")
    ).join(candidates.groupBy(*NAME_KEY).count(), NAME_KEY)
    return lookup_join(name_usage.filter("cites"), name_lookup, NAME_KEY).select(
        "bla_number",
        *NAME_KEY,
        (F.coalesce("count", F.lit(0)) - F.col("bears").cast("long")).alias(
            "candidates"
        ),
        F.get(F.array_remove("smallest", F.col("bla_number")), 0).alias(
            "reference_bla_number"
        ),
    )


def summarize_competition(listings: DataFrame) -> DataFrame:
    """Count biosimilars per reference licence, and days from exclusivity end to first approval."""
    interchangeable_expiry_col = "first_interchangeable_exclusivity_exp_date"
    exclusivity_expiry_col = "ref_product_exclusivity_exp_date"
    licensed_rows = _filter_licensed_rows(listings)
    licence_dates = (
        parse_dates(licensed_rows, interchangeable_expiry_col, "approval_date")
        .groupBy("bla_number")
        .agg(
            F.min(interchangeable_expiry_col).alias("interchangeable"),
            F.min("approval_date").alias("entry"),
        )
    )
    reference_exclusivities = (
        parse_dates(licensed_rows, exclusivity_expiry_col)
        .groupBy(F.col("bla_number").alias("reference_bla_number"))
        .agg(F.max(exclusivity_expiry_col).alias("exclusivity_end"))
    )
    links = resolve_reference_links(listings).select(
        "bla_number", "reference_bla_number"
    )
    biosimilar_stats = (
        lookup_join(links.dropna().distinct(), licence_dates, "bla_number")
        .groupBy("reference_bla_number")
        .agg(
            F.count("*").alias("biosimilars"),
            F.count("interchangeable").alias("interchangeables"),
            F.min("entry").alias("first_biosimilar_approval"),
        )
    )
    return biosimilar_stats.join(
        reference_exclusivities, "reference_bla_number", "left"
    ).withColumn(
        "days_after_exclusivity",
        F.datediff("first_biosimilar_approval", "exclusivity_end"),
    )
