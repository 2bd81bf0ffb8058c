"""DuckDB reference queries for the marts."""

from materia.plans.approved import sql as approved
from materia.plans.biologics import sql as biologics

APPROVED_PRODUCTS = f"""
SELECT appl_no, product_no, trade_name, active_ingredient, strength, dosage_form, route,
       marketing_status, te_code, reference_listed_drug_flag, reference_standard_flag,
       applicant_name, appl_type, appl_status, first_approval_date
FROM ({approved.PRODUCT_DIMENSION}) LEFT JOIN ({approved.APPLICATION_DIMENSION}) USING (appl_no)
"""

DATED_PATENTS = f"""
SELECT appl_no, product_no, patent_no, patent_expiration, patent_use_code, drug_substance_flag,
       drug_product_flag, delist_requested
FROM ({approved.PATENT_FACT}) WHERE patent_expiration IS NOT NULL
"""

DATED_EXCLUSIVITIES = f"""
SELECT * EXCLUDE (notes, file_date)
FROM ({approved.EXCLUSIVITY_FACT}) WHERE exclusivity_end_date IS NOT NULL
"""

BIOLOGIC_PRODUCTS = f"""
SELECT * EXCLUDE (reference_product_name) FROM ({biologics.PRODUCT_DIMENSION})
"""

BIOSIMILARS = f"""
SELECT * EXCLUDE (reference_bla_number) FROM ({biologics.BIOSIMILAR_DIMENSION})
"""

BUNDLE_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS mart_name, count(*) AS row_count,
           (SELECT count(*) FROM ({source_sql})) - count(*) AS dropped_rows
    FROM ({mart_sql})
    """
    for name, mart_sql, source_sql in (
        ("ob_products", APPROVED_PRODUCTS, approved.PRODUCT_DIMENSION),
        ("ob_patents", DATED_PATENTS, approved.PATENT_FACT),
        ("ob_exclusivity", DATED_EXCLUSIVITIES, approved.EXCLUSIVITY_FACT),
        ("pb_products", BIOLOGIC_PRODUCTS, biologics.PRODUCT_DIMENSION),
        ("pb_biosimilars", BIOSIMILARS, biologics.BIOSIMILAR_DIMENSION),
    )
)
