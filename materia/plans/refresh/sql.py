"""DuckDB reference queries for the warehouse refresh jobs."""

from materia.plans.approved import sql as approved
from materia.plans.biologics import sql as biologics
from materia.plans.concepts import sql as concepts

STAR_TABLES = {
    "ob_dim_application": approved.APPLICATION_DIMENSION,
    "ob_dim_product": approved.PRODUCT_DIMENSION,
    "ob_dim_tecode": approved.CODE_DIMENSION,
    "ob_dim_product_te": approved.PRODUCT_CODE_BRIDGE,
    "ob_fact_exclusivity": approved.EXCLUSIVITY_FACT,
    "ob_fact_patent": approved.PATENT_FACT,
    "pb_dim_application": biologics.APPLICATION_DIMENSION,
    "pb_dim_product": biologics.PRODUCT_DIMENSION,
    "pb_dim_biosimilar": biologics.BIOSIMILAR_DIMENSION,
    "pb_fact_exclusivity": biologics.EXCLUSIVITY_FACT,
    "rxnorm_dim_ingredient": concepts.INGREDIENT_DIMENSION,
    "rxnorm_dim_product": concepts.PRODUCT_DIMENSION,
    "rxnorm_dim_productpack": concepts.PACK_DIMENSION,
}

_RECORDS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, to_json(built) AS record FROM ({query}) AS built"
    for name, query in STAR_TABLES.items()
)

REFRESH_SUMMARY = f"""
WITH records AS MATERIALIZED ({_RECORDS}),
keys AS (
    SELECT table_name, [record->>name FOR name IN key_columns] AS own,
           [record->>name FOR name IN link_columns] AS link
    FROM records JOIN table_rules USING (table_name)
), parents AS (
    SELECT table_rules.table_name, [record->>name FOR name IN link_columns] AS link
    FROM records JOIN table_rules ON parent_table = records.table_name
), counts AS (
    SELECT table_name, count(*) AS built,
           count(*) FILTER (len(own) > 0) - count(DISTINCT own) FILTER (len(own) > 0) AS repeats,
           count(*) FILTER (list_count(own) < len(own)) AS gaps
    FROM keys GROUP BY ALL
), orphans AS (
    SELECT table_name, count(DISTINCT link) AS strays
    FROM keys ANTI JOIN parents USING (table_name, link)
    WHERE list_count(link) = len(link) AND table_name IN (SELECT table_name FROM parents)
    GROUP BY ALL
)
SELECT table_name, coalesce(built, 0) AS row_count, coalesce(repeats, 0) AS duplicate_keys,
       coalesce(gaps, 0) AS null_keys, coalesce(strays, 0) AS orphan_keys,
       if(bool_and(built IS NOT NULL) OVER (), built, 0) AS rows_loaded
FROM table_rules LEFT JOIN counts USING (table_name) LEFT JOIN orphans USING (table_name)
"""

DIMENSION_AND_FACT_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{schema}' AS schema_name, '{table}' AS table_name, column_name, count(*) AS row_count,
           count(cell) AS filled, max(length(cell))::INTEGER AS max_length
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({STAR_TABLES[source]}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
    """
    for schema, table, source in (
        ("dim", "ob_application", "ob_dim_application"),
        ("dim", "ob_product", "ob_dim_product"),
        ("dim", "ob_tecode", "ob_dim_tecode"),
        ("dim", "ob_productte", "ob_dim_product_te"),
        ("fact", "ob_exclusivity", "ob_fact_exclusivity"),
        ("fact", "ob_patent", "ob_fact_patent"),
    )
)
