"""DuckDB reference queries for the data quality reports."""

from materia.plans.sql import (
    EXCLUSIVITIES,
    HAS_PRODUCT_KEY,
    PATENTS,
    PRODUCTS,
    approval_date,
    clean,
    date,
    flag,
)

_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, raw, {clean("raw")} AS cell
    FROM {table} UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (COLUMNS(* EXCLUDE ({extra_excludes} release_date, received_at))))
    """
    for table, extra_excludes in (
        ("drug_products", "row_id,"),
        ("drug_patents", ""),
        ("drug_exclusivities", ""),
        ("biologic_listings", "row_id,"),
    )
)

COLUMN_PROFILE = f"""
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing,
       count(*) FILTER (cell <> raw) AS padded, max(length(cell))::INTEGER AS max_length,
       count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS integers,
       count({flag("cell")}) AS flags
FROM ({_CELLS}) GROUP BY ALL
"""

EXACT_COLUMN_CARDINALITY = f"""
SELECT table_name, column_name, count(cell) AS filled, count(DISTINCT cell) AS distinct_values
FROM ({_CELLS}) GROUP BY ALL
"""

UNPARSED_VALUES = f"""
SELECT table_name, column_name, cell AS raw_value,
       CASE WHEN column_name LIKE '%date%' THEN 'date'
            WHEN column_name LIKE '%flag' OR column_name IN ('rld', 'rs') THEN 'flag'
       END AS expected,
       count(*) AS row_count
FROM ({_CELLS})
WHERE cell IS NOT NULL AND expected IS NOT NULL AND CASE
    WHEN expected = 'flag' THEN {flag("cell")} IS NULL
    WHEN table_name = 'biologic_listings' THEN {date("cell")} IS NULL
    ELSE {approval_date("cell")} IS NULL END
GROUP BY ALL
"""

DUPLICATE_PRODUCT_KEYS = f"""
SELECT appl_no, product_no, count(*) - 1 AS extra_rows, NOT ({HAS_PRODUCT_KEY}) AS null_key,
       count(DISTINCT [ingredient, df_route, trade_name, applicant, strength, appl_type, te_code,
                       approval_date, rld, rs, marketing_type, applicant_full_name]) AS variants,
       count(DISTINCT release_date) AS releases, min(row_id) AS first_row_id
FROM {PRODUCTS} GROUP BY appl_no, product_no HAVING extra_rows > 0 OR null_key
"""

ORPHAN_RATES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS fact_table, count(*) AS fact_keys, count(*) - count(known) AS orphan_keys,
           100.0::DOUBLE * orphan_keys / nullif(fact_keys, 0) AS orphan_percent,
           array_to_string((list(appl_no || '/' || product_no ORDER BY appl_no, product_no)
                            FILTER (known IS NULL))[:3], '; ') AS examples
    FROM (SELECT DISTINCT appl_no, product_no FROM {source_sql} WHERE {HAS_PRODUCT_KEY})
    LEFT JOIN (SELECT DISTINCT appl_no, product_no, true AS known FROM {PRODUCTS})
    USING (appl_no, product_no)
    """
    for name, source_sql in (
        ("ob_fact_patent", PATENTS),
        ("ob_fact_exclusivity", EXCLUSIVITIES),
    )
)

QUARANTINED_PATENTS = f"""
WITH known AS {PRODUCTS}
SELECT * FROM (
    SELECT appl_no, product_no, patent_no, release_date,
           CASE WHEN NOT ({HAS_PRODUCT_KEY}) THEN 'null_key'
                WHEN NOT EXISTS (FROM known WHERE known.appl_no = line.appl_no)
                    THEN 'unknown_application'
                WHEN NOT EXISTS (
                    FROM known WHERE known.appl_no = line.appl_no
                                 AND known.product_no = line.product_no) THEN 'unknown_product'
           END AS reason
    FROM {PATENTS} AS line
) WHERE reason IS NOT NULL
"""
