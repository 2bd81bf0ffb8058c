"""DuckDB reference queries that define the expected results of the approved-drug jobs."""

from materia.plans.sql import (
    CURRENT_PRODUCTS,
    EXCLUSIVITIES,
    HAS_PRODUCT_KEY,
    IS_MARKETED,
    PATENTS,
    PRODUCTS,
    approval_date,
    clean,
    codes,
    flag,
    name_key,
)

APPLICATION_DIMENSION = f"""
SELECT appl_no,
       first(appl_type ORDER BY row_id) FILTER (appl_type IS NOT NULL) AS appl_type,
       first(applicant_full_name ORDER BY row_id) FILTER (applicant_full_name IS NOT NULL)
           AS applicant_name,
       CASE WHEN bool_or({IS_MARKETED}) THEN 'Active' ELSE 'Discontinued' END AS appl_status,
       min({approval_date("approval_date")}) AS first_approval_date,
       NULL::DATE AS last_update_date
FROM {PRODUCTS} WHERE appl_no IS NOT NULL GROUP BY appl_no
"""

PRODUCT_DIMENSION = f"""
SELECT appl_no, product_no, trade_name, ingredient AS active_ingredient, strength,
       {clean("split_part(df_route, ';', 1)")} AS dosage_form,
       {clean("regexp_extract(df_route, '(?s);(.*)', 1)")} AS route,
       {flag("rld")} AS reference_listed_drug_flag,
       {flag("rs")} AS reference_standard_flag,
       marketing_type AS marketing_status,
       {codes("te_code")}[1] AS te_code,
       NULL::VARCHAR AS rxcui_ingredient, NULL::VARCHAR AS rxcui_product,
       NULL::DATE AS last_update_date
FROM {PRODUCTS}
"""

CODE_DIMENSION = f"""
SELECT DISTINCT unnest({codes("te_code")}) AS te_code, NULL::VARCHAR AS te_description
FROM drug_products
"""

PRODUCT_CODE_BRIDGE = f"""
SELECT DISTINCT appl_no, product_no, unnest({codes("te_code")}) AS te_code
FROM {PRODUCTS} WHERE {HAS_PRODUCT_KEY}
"""

EXCLUSIVITY_FACT = f"""
SELECT DISTINCT appl_no, product_no, exclusivity_code,
       {approval_date("exclusivity_date")} AS exclusivity_end_date,
       NULL::VARCHAR AS notes, NULL::DATE AS file_date
FROM {EXCLUSIVITIES}
"""

PATENT_FACT = f"""
SELECT DISTINCT appl_no, product_no, patent_no,
       {approval_date("patent_expire_date_text")} AS patent_expiration,
       {flag("drug_substance_flag")} AS drug_substance_flag,
       {flag("drug_product_flag")} AS drug_product_flag,
       patent_use_code,
       {flag("delist_flag")} AS delist_requested,
       NULL::VARCHAR AS pediatric_extension,
       {approval_date("submission_date")} AS file_date
FROM {PATENTS}
"""

CURRENT_PRODUCT_TABLE = f"""
SELECT appl_no, product_no, trade_name, ingredient AS active_ingredient, strength,
       marketing_type AS marketing_status, te_code AS te_codes,
       applicant_full_name AS applicant_name, row_id, first_release, release_date AS last_release
FROM {CURRENT_PRODUCTS}
JOIN (SELECT appl_no, product_no, min(release_date) AS first_release FROM {PRODUCTS} GROUP BY ALL)
USING (appl_no, product_no)
"""

STATUS_HISTORY = f"""
WITH states AS (
    SELECT appl_no, product_no, release_date, upper(marketing_type) AS marketing_status,
           upper(applicant_full_name) AS applicant_name
    FROM {PRODUCTS} WHERE {HAS_PRODUCT_KEY}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY appl_no, product_no, release_date)
), changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY appl_no, product_no ORDER BY release_date)
    QUALIFY row_number() OVER w = 1
         OR marketing_status IS DISTINCT FROM lag(marketing_status) OVER w
         OR applicant_name IS DISTINCT FROM lag(applicant_name) OVER w
)
SELECT appl_no, product_no, (row_number() OVER w)::INTEGER AS version_no, marketing_status,
       applicant_name, release_date AS valid_from, lead(release_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY appl_no, product_no ORDER BY release_date)
"""

RELEASE_CHANGES = f"""
WITH versions AS (
    SELECT *, marketing_status IN ('RX', 'OTC') AS on_sale, {name_key("applicant_name")} AS holder
    FROM ({STATUS_HISTORY})
), compared AS (
    SELECT *, lag(on_sale IGNORE NULLS) OVER w AS was_on_sale,
           lag(holder IGNORE NULLS) OVER w AS was_holder
    FROM versions WINDOW w AS (PARTITION BY appl_no, product_no ORDER BY valid_from)
)
SELECT release_date, count(*) FILTER (version_no = 1) AS added,
       count(*) FILTER (was_on_sale AND NOT on_sale) AS withdrawn,
       count(*) FILTER (on_sale AND NOT was_on_sale) AS returned,
       count(*) FILTER (holder <> was_holder) AS changed_holder
FROM (SELECT DISTINCT release_date FROM drug_products) LEFT JOIN compared ON valid_from = release_date
GROUP BY ALL
"""
