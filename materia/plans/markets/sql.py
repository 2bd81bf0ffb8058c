"""DuckDB reference queries for the market analyses."""

from materia.plans.sql import (
    BASE_PATENT,
    CURRENT_PRODUCTS,
    EXCLUSIVITIES,
    IS_MARKETED,
    LISTINGS,
    PATENTS,
    approval_date,
    codes,
    flag,
    name_key,
)

_EXPIRY = approval_date("patent_expire_date_text")

_UPPERCASED_PRODUCTS = f"""(
SELECT appl_no, product_no, trade_name,
       upper(COLUMNS('ingredient|df_route|strength|applicant$|appl_type|marketing_type|te_code')),
       {approval_date("approval_date")} AS approved
FROM {CURRENT_PRODUCTS}
)"""

PROTECTION_END_DATES = f"""
SELECT appl_no, product_no, coalesce(patent_count, 0) AS patents, last_patent_expiry,
       last_exclusivity_end, greatest(last_patent_expiry, last_exclusivity_end) AS protected_until,
       CASE WHEN protected_until = last_patent_expiry THEN 'patent'
            WHEN protected_until = last_exclusivity_end THEN 'exclusivity'
            ELSE 'none' END AS driver
FROM {CURRENT_PRODUCTS}
LEFT JOIN (
    SELECT appl_no, product_no, count(DISTINCT patent_no) AS patent_count,
           max({_EXPIRY}) AS last_patent_expiry
    FROM {PATENTS}
    WHERE patent_no IS NOT NULL AND {_EXPIRY} IS NOT NULL
      AND {flag("delist_flag")} IS DISTINCT FROM 'Y'
    GROUP BY ALL
) USING (appl_no, product_no)
LEFT JOIN (
    SELECT appl_no, product_no, max({approval_date("exclusivity_date")}) AS last_exclusivity_end
    FROM {EXCLUSIVITIES} GROUP BY ALL
) USING (appl_no, product_no)
"""

CLIFF_CALENDAR = f"""
SELECT *, sum(products) OVER (PARTITION BY applicant_key ORDER BY expiry_year)
          / sum(products) OVER (PARTITION BY applicant_key) AS cumulative_share
FROM (
    SELECT {name_key("applicant_full_name")} AS applicant_key,
           year(protected_until)::INTEGER AS expiry_year,
           count(*) AS products, count(DISTINCT appl_no) AS applications
    FROM {CURRENT_PRODUCTS} JOIN ({PROTECTION_END_DATES}) USING (appl_no, product_no)
    WHERE upper(appl_type) = 'N' AND {IS_MARKETED} AND protected_until >= DATE '2026-01-01'
      AND applicant_key IS NOT NULL
    GROUP BY ALL
)
"""

UNPROTECTED_WITHOUT_GENERIC = f"""
WITH products AS {_UPPERCASED_PRODUCTS}
SELECT appl_no, product_no, trade_name, ingredient, df_route, strength, protected_until
FROM products JOIN ({PROTECTION_END_DATES}) USING (appl_no, product_no)
ANTI JOIN (FROM products WHERE appl_type = 'A') USING (ingredient, df_route, strength)
WHERE appl_type = 'N' AND {IS_MARKETED} AND ingredient || df_route || strength IS NOT NULL
  AND (protected_until IS NULL OR protected_until < DATE '2026-01-01')
"""

MARKETS = f"""
SELECT ingredient, df_route,
       count(DISTINCT appl_no) FILTER (appl_type = 'N') AS innovator_applications,
       count(DISTINCT appl_no) FILTER (appl_type = 'A') AS generic_applications,
       count(DISTINCT applicant) FILTER (appl_type = 'A' AND {IS_MARKETED})
           AS active_generic_holders,
       min(approved) FILTER (appl_type = 'N') AS first_innovator_approval,
       min(approved) FILTER (appl_type = 'A') AS first_generic_approval,
       (first_generic_approval - first_innovator_approval)::INTEGER AS lag_days
FROM {_UPPERCASED_PRODUCTS} WHERE ingredient || df_route IS NOT NULL
GROUP BY ingredient, df_route
"""

SUBSTITUTES = f"""
WITH eligible AS MATERIALIZED (
    SELECT *, list_sort(list_distinct([c FOR c IN {codes("te_code")} IF c LIKE 'A%'])) AS rated
    FROM {_UPPERCASED_PRODUCTS} WHERE {IS_MARKETED}
)
SELECT own.appl_no, own.product_no, array_to_string(own.rated, ',') AS a_codes,
       count(*) - 1 AS substitutes,
       count(*) FILTER (other.appl_type = 'A'
           AND (other.appl_no, other.product_no) <> (own.appl_no, own.product_no))
           AS generic_substitutes
FROM eligible AS own JOIN eligible AS other USING (ingredient, df_route, strength)
WHERE list_has_any(own.rated, other.rated) GROUP BY ALL
"""

PATENTS_IN_FORCE = f"""
WITH lives AS (
    SELECT min({approval_date("submission_date")}) AS first_day, max({_EXPIRY}) AS last_day
    FROM {PATENTS} WHERE {BASE_PATENT} IS NOT NULL
    GROUP BY {BASE_PATENT} HAVING first_day <= last_day
), life_months AS (
    SELECT *, unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH))
              AS month
    FROM lives
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM life_months
)
SELECT month::DATE AS month_start,
       count(*) FILTER (month BETWEEN first_day AND last_day) AS in_force,
       count(*) FILTER (month = date_trunc('month', first_day)) AS started,
       count(*) FILTER (month = date_trunc('month', last_day)) AS ended
FROM calendar LEFT JOIN life_months USING (month) GROUP BY month
"""

EXPIRY_REVISIONS = f"""
WITH listed AS (
    SELECT upper(patent_no) AS patent_no, appl_no, product_no, release_date, max({_EXPIRY}) AS expiry
    FROM {PATENTS} WHERE patent_no || appl_no || product_no IS NOT NULL
    GROUP BY ALL HAVING expiry IS NOT NULL
), differences AS (
    SELECT now.patent_no, now.release_date, 'moved' AS kind, now.expiry, was.expiry AS other_expiry,
           count(*) AS products
    FROM listed AS now ASOF JOIN listed AS was
      ON now.patent_no = was.patent_no AND now.appl_no = was.appl_no
     AND now.product_no = was.product_no AND now.release_date > was.release_date
    GROUP BY ALL
    UNION ALL
    SELECT patent_no, release_date, 'products_disagree', max(expiry), min(expiry), count(*)
    FROM listed GROUP BY ALL
)
SELECT *, (expiry - other_expiry)::INTEGER AS days FROM differences WHERE expiry <> other_expiry
"""


def _connected_components(pairs_sql: str) -> str:
    """Build SQL mapping each `member` to the `smallest` one connected to it via shared `link`s."""
    return f"""(
    WITH RECURSIVE pairs AS MATERIALIZED ({pairs_sql}),
    labels (member, smallest) USING KEY (member) AS (
        SELECT DISTINCT member, member FROM pairs
        UNION ALL
        SELECT other.member, min(labels.smallest)
        FROM labels JOIN pairs AS own USING (member) JOIN pairs AS other USING (link)
        JOIN recurring.labels AS known ON known.member = other.member
        WHERE labels.smallest < known.smallest GROUP BY other.member
    )
    SELECT * FROM labels
    )"""


_PATENT_PAIRS = f"""
SELECT DISTINCT appl_no AS member, {BASE_PATENT} AS link
FROM {PATENTS} WHERE member IS NOT NULL AND link IS NOT NULL
"""

PATENT_FAMILIES = f"""
SELECT DISTINCT member AS appl_no, smallest AS family_id,
       count(DISTINCT member) OVER (PARTITION BY smallest) AS family_applications,
       count(DISTINCT link) OVER (PARTITION BY smallest) AS family_patents
FROM {_connected_components(_PATENT_PAIRS)} JOIN ({_PATENT_PAIRS}) USING (member)
"""

EXACT_PATENT_COUNTS = f"""
WITH lines AS (SELECT release_date, {BASE_PATENT} AS patent FROM {PATENTS})
SELECT release_date, count(*) AS row_count, count(DISTINCT patent) AS patents,
       (SELECT count(DISTINCT patent) FROM lines AS earlier
        WHERE earlier.release_date <= lines.release_date) AS patents_so_far
FROM lines GROUP BY release_date
"""

SORTED_PATENT_LIVES = f"""
SELECT release_date,
       CASE WHEN {flag("drug_substance_flag")} = 'Y' THEN 'substance'
            WHEN {flag("drug_product_flag")} = 'Y' THEN 'product' ELSE 'other' END AS claim_kind,
       list_sort(list({_EXPIRY} - release_date)) AS lives
FROM {PATENTS} WHERE {_EXPIRY} IS NOT NULL GROUP BY ALL
"""

PORTFOLIOS = f"""
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY holder) AS uses FROM (
        SELECT applicant_full_name AS holder, appl_no, {IS_MARKETED} AS marketed
        FROM {CURRENT_PRODUCTS}
        UNION ALL BY NAME
        SELECT applicant AS holder, bla_number FROM {LISTINGS} WHERE bla_number IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY bla_number ORDER BY release_date DESC, row_id DESC) = 1
    )
)
SELECT {name_key("holder")} AS applicant_key,
       first(holder ORDER BY uses DESC, holder) AS display_name, count(appl_no) AS products,
       count(DISTINCT appl_no) AS applications, count(*) FILTER (marketed) AS marketed_products,
       count(bla_number) AS licences
FROM holdings WHERE applicant_key IS NOT NULL GROUP BY ALL
"""

_NAME_PAIRS = f"""
SELECT {name_key("applicant_full_name")} AS member, {name_key("applicant")} AS link,
       count(*) AS uses
FROM drug_products WHERE member IS NOT NULL GROUP BY ALL
"""

COMPANY_GROUPS = f"""
SELECT member AS applicant_key, sum(uses)::BIGINT AS row_count,
       first(member) OVER (PARTITION BY smallest ORDER BY sum(uses) DESC, member) AS group_key,
       count(*) OVER (PARTITION BY smallest) AS group_size
FROM {_connected_components(_NAME_PAIRS)} JOIN ({_NAME_PAIRS}) USING (member)
GROUP BY member, smallest
"""

LIKELY_MISSPELLINGS = f"""
WITH names AS MATERIALIZED (
    SELECT DISTINCT {name_key("name")} AS name_key
    FROM (
        SELECT applicant_full_name AS name FROM drug_products
        UNION SELECT applicant FROM biologic_listings
    ) WHERE length(name_key) >= 8
)
SELECT a.name_key AS key_a, b.name_key AS key_b,
       levenshtein(a.name_key, b.name_key)::INTEGER AS distance
FROM names AS a JOIN names AS b ON a.name_key < b.name_key WHERE distance <= 2
"""

HELD_OUT_PRODUCTS = f"""
SELECT appl_no, product_no, (marketing_type = 'DISCN')::INTEGER AS label
FROM {_UPPERCASED_PRODUCTS}
WHERE marketing_type IN ('DISCN', 'RX', 'OTC') AND right(appl_no, 1) IN ('0', '1')
"""

HELD_OUT_MARKETS = f"""
SELECT ingredient, df_route, if(lag_days IS NULL, 'forecast', 'test') AS role, lag_days
FROM ({MARKETS})
WHERE first_innovator_approval IS NOT NULL
  AND (lag_days IS NULL OR left(ingredient, 1) BETWEEN 'A' AND 'F')
"""
