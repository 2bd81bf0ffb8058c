"""DuckDB SQL equivalents of the biologics jobs."""

from materia.plans.downloads.sql import head_text
from materia.plans.sql import LISTINGS, null_if_not_applicable, date

PRODUCT_DIMENSION = f"""
SELECT DISTINCT bla_number, proper_name, proprietary_name, applicant, dosage_form,
       route_of_administration AS route, strength,
       ref_product_proprietary_name AS reference_product_name,
       if({null_if_not_applicable("ref_product_proprietary_name")} IS NULL, 'Y', 'N')
           AS is_reference_product_flag,
       {date("approval_date")} AS bla_approval_date
FROM {LISTINGS}
"""

BIOSIMILAR_DIMENSION = f"""
SELECT DISTINCT bla_number, proprietary_name AS biosimilar_proprietary_name,
       proper_name AS biosimilar_proper_name,
       coalesce({null_if_not_applicable("ref_product_proprietary_name")},
                {null_if_not_applicable("ref_product_proper_name")}) AS reference_product_name,
       NULL::VARCHAR AS reference_bla_number,
       if(first_interchangeable_exclusivity_exp_date IS NULL, 'N', 'Y') AS interchangeability_flag,
       {date("coalesce(date_of_first_licensure, approval_date)")} AS licensure_date
FROM {LISTINGS} WHERE reference_product_name IS NOT NULL
"""

EXCLUSIVITY_FACT = f"""
SELECT DISTINCT bla_number, {null_if_not_applicable("ref_product_proprietary_name")} AS reference_product_name,
       exclusivity_type, {date("cell")} AS exclusivity_end_date, NULL::VARCHAR AS notes
FROM {LISTINGS} UNPIVOT (cell FOR exclusivity_type IN (
    exclusivity_expiration_date AS 'ExclusivityExpirationDate',
    first_interchangeable_exclusivity_exp_date AS 'FirstInterchangeableExclusivityExpDate',
    ref_product_exclusivity_exp_date AS 'RefProductExclusivityExpDate',
    orphan_exclusivity_exp_date AS 'OrphanExclusivityExpDate'))
WHERE upper(cell) <> 'N/A'
"""

APPLICATION_DIMENSION = f"""
SELECT bla_number, applicant, coalesce(licensure, marketing_status) AS status,
       if(count(licensed) OVER () > 0, licensed, approved) AS original_licensure_date,
       approved AS last_update_date
FROM (
    SELECT *, {date("date_of_first_licensure")} AS licensed, {date("approval_date")} AS approved
    FROM {LISTINGS}
)
QUALIFY row_id = min(row_id) OVER (PARTITION BY bla_number)
"""

FOLDER_SCREEN = rf"""
SELECT file_id, file_name, octet_length(content) AS size_bytes,
       CASE WHEN NOT regexp_matches(lower(file_name), '\.(csv|xlsx|xls|zip)$') THEN 'wrong_type'
            WHEN lower(file_name) IN ('pb_dim_product.csv', 'pb_dim_biosimilar.csv',
                                      'pb_fact_exclusivity.csv', 'pb_dim_application.csv')
                THEN 'curated'
            WHEN size_bytes < 1024 THEN 'too_small'
            WHEN regexp_matches({head_text(200)}, '<html|<!doctype') THEN 'html'
            ELSE 'usable' END AS verdict
FROM landed_files WHERE folder = 'biologics'
"""

CALENDAR_GAPS = f"""
WITH calendar AS (
    SELECT (date_trunc('month', latest) - to_months(back::INTEGER))::DATE AS month_start,
           unnest(['csv', 'xlsx', 'zip']) AS extension
    FROM (SELECT max(release_date) AS latest, unnest(range(8)) AS back FROM landed_files)
    WHERE latest IS NOT NULL
), screened AS (
    SELECT landed_files.*, verdict FROM landed_files JOIN ({FOLDER_SCREEN}) USING (file_id)
)
SELECT month_start, extension, lower(monthname(month_start)) AS month_name,
       strftime(month_start, '%m') AS month_number, count(file_id) AS files,
       count(*) FILTER (verdict = 'usable') AS usable_files, usable_files = 0 AS is_gap
FROM calendar LEFT JOIN screened
  ON date_trunc('month', release_date) = month_start AND lower(file_name) LIKE '%.' || extension
GROUP BY month_start, extension
"""

REFERENCE_LINKS = f"""
WITH named AS (
    SELECT bla_number, nullif(upper(COLUMNS('_name$')), 'N/A')
    FROM {LISTINGS} WHERE bla_number IS NOT NULL
), biosimilars AS (
    SELECT DISTINCT bla_number,
           if(ref_product_proprietary_name IS NULL, 'proper', 'proprietary') AS name_kind,
           coalesce(ref_product_proprietary_name, ref_product_proper_name) AS reference_name
    FROM named WHERE reference_name IS NOT NULL
), originals AS (
    SELECT DISTINCT bla_number AS original, unnest(['proprietary', 'proper']) AS kind,
           unnest([proprietary_name, proper_name]) AS name
    FROM named WHERE coalesce(ref_product_proprietary_name, ref_product_proper_name) IS NULL
)
SELECT bla_number, name_kind, reference_name, count(original) AS candidates,
       min(original) AS reference_bla_number
FROM biosimilars LEFT JOIN originals
  ON kind = name_kind AND name = reference_name AND original <> bla_number
GROUP BY ALL
"""

BIOSIMILAR_COMPETITION = f"""
SELECT reference_bla_number, count(DISTINCT bla_number) AS biosimilars,
       count(DISTINCT bla_number)
           FILTER ({date("first_interchangeable_exclusivity_exp_date")} IS NOT NULL)
           AS interchangeables,
       min({date("approval_date")}) AS first_biosimilar_approval,
       max(protected_until) AS exclusivity_end,
       (first_biosimilar_approval - exclusivity_end)::INTEGER AS days_after_exclusivity
FROM ({REFERENCE_LINKS})
JOIN {LISTINGS} USING (bla_number)
JOIN (
    SELECT bla_number AS reference_bla_number,
           max({date("ref_product_exclusivity_exp_date")}) AS protected_until
    FROM {LISTINGS} GROUP BY ALL
) USING (reference_bla_number)
GROUP BY reference_bla_number
"""
