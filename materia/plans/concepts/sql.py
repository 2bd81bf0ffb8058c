"""DuckDB SQL equivalents of the drug concept jobs."""

from materia.plans.sql import CURRENT_PRODUCTS, WHITESPACE, clean, name_key, trim


def _latest_responses(endpoint: str) -> str:
    return f"""(
    SELECT request, try_cast(body AS JSON) AS answer
    FROM service_responses WHERE endpoint = '{endpoint}' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY request ORDER BY response_id DESC) = 1
    )"""


def _entries(endpoint: str, root_key: str) -> str:
    return f"""(
    SELECT request, row_number() OVER (PARTITION BY request ORDER BY group_no, entry_no) AS place,
           entry->>'rxcui' AS id, entry->>'name' AS name, entry->>'tty' AS tty, group_tty
    FROM (
        SELECT request, group_no, concepts->>'tty' AS group_tty,
               unnest(concepts->'$.conceptProperties[*]') AS entry,
               generate_subscripts(json_extract(concepts, '$.conceptProperties[*]'), 1) AS entry_no
        FROM (
            SELECT request, unnest(answer->'$.{root_key}.conceptGroup[*]') AS concepts,
                   generate_subscripts(json_extract(answer, '$.{root_key}.conceptGroup[*]'), 1)
                       AS group_no
            FROM {_latest_responses(endpoint)}
        )
    )
    )"""


def _strength(expr: str) -> str:
    pattern = rf"(?i)\d+(\.\d+)?[{WHITESPACE}]*(mg|mcg|g|units|ml|%)"
    return f"nullif(regexp_extract({expr}, '{pattern}'), '')"


_RELATED = _entries("allrelated", "allRelatedGroup")

NAME_RESOLUTION = f"""
SELECT name_id, drug_name, nullif(answer->>'$.idGroup.rxnormId[0]', '') AS rxcui,
       coalesce(json_array_length(answer, '$.idGroup.rxnormId'), 0)::INTEGER AS candidates
FROM (SELECT name_id, {clean("drug_name")} AS drug_name FROM lookup_names)
LEFT JOIN {_latest_responses("rxcui")} ON request = drug_name
WHERE drug_name IS NOT NULL
"""

CONCEPT_PROPERTIES = f"""
SELECT request AS rxcui,
       {clean("answer->>'$.properties.name'")} AS concept_name,
       {clean("answer->>'$.properties.tty'")} AS tty,
       {clean("answer->>'$.properties.rxstring'")} AS rxstring,
       {_strength("coalesce(rxstring, concept_name)")} AS strength
FROM (SELECT DISTINCT request FROM service_responses WHERE endpoint = 'properties')
LEFT JOIN {_latest_responses("properties")} USING (request)
"""

RELATED_EDGES = f"""
SELECT request AS rxcui, place::INTEGER AS position, id AS related_rxcui, name AS related_name,
       tty AS related_tty
FROM {_RELATED}
"""

SEARCH_RESULTS = f"""
SELECT request AS search_name, id AS product_rxcui,
       (row_number() OVER (PARTITION BY request ORDER BY min(place)))::INTEGER AS position
FROM {_entries("drugs", "drugGroup")}
WHERE group_tty IN ('SCD', 'SBD') AND id <> '' GROUP BY request, id
"""

NAME_EXPANSION = f"""
WITH resolved AS (SELECT * FROM ({NAME_RESOLUTION}) WHERE rxcui IS NOT NULL),
searches AS ({SEARCH_RESULTS}),
related AS {_RELATED},
brands AS (
    SELECT request, name, row_number() OVER (PARTITION BY request ORDER BY place) AS brand_no
    FROM related WHERE tty = 'BN' QUALIFY brand_no <= 3
), findings (name_id, rxcui, product_rxcui, way, step, place) AS (
    SELECT name_id, rxcui, product_rxcui, 'search', 1, position
    FROM resolved JOIN searches ON search_name = drug_name
    UNION ALL SELECT name_id, rxcui, id, 'related', 2, place
    FROM resolved JOIN related ON request = rxcui WHERE tty IN ('SCD', 'SBD') AND id <> ''
    UNION ALL SELECT name_id, rxcui, product_rxcui, 'brand', 2 + brand_no, position
    FROM resolved JOIN brands ON request = rxcui JOIN searches ON search_name = name
    UNION ALL SELECT name_id, rxcui, product_rxcui, 'lower', 6, position
    FROM resolved JOIN searches ON search_name = lower(drug_name)
    UNION ALL SELECT name_id, rxcui, product_rxcui, 'upper', 7, position
    FROM resolved JOIN searches ON search_name = upper(drug_name)
), firsts AS (
    SELECT * FROM findings
    QUALIFY (step < 6 OR min(step) OVER (PARTITION BY name_id) >= 6)
        AND row_number() OVER (PARTITION BY name_id, product_rxcui ORDER BY step, place) = 1
)
SELECT name_id, product_rxcui, rxcui AS ingredient_rxcui, way AS found_by,
       (row_number() OVER (PARTITION BY name_id ORDER BY step, place))::INTEGER AS position
FROM firsts
"""

_FIRST_MATCHES = f"""(
SELECT * FROM ({NAME_EXPANSION}) QUALIFY name_id = min(name_id) OVER (PARTITION BY product_rxcui)
)"""

PACK_CODE_STATUS = f"""
SELECT request AS product_rxcui, replace(code, '-', '') AS ndc11, max(is_current) AS is_current
FROM (
    SELECT request, is_current, unnest(answer->>'$.ndcGroup.ndcList.ndc[*]') AS code
    FROM (
        SELECT *, 1 AS is_current FROM {_latest_responses("ndcs")}
        UNION ALL SELECT *, 0 FROM {_latest_responses("allndcs")}
    )
)
WHERE code IS NOT NULL GROUP BY ALL
"""

PACK_CODE_CONFLICTS = f"""
SELECT ndc11, NOT regexp_full_match(ndc11, '[0-9]{{11}}') AS malformed, count(*) AS products,
       count(*) FILTER (is_current = 1) AS current_products,
       string_agg(product_rxcui, '; ' ORDER BY product_rxcui) AS product_rxcuis
FROM ({PACK_CODE_STATUS}) GROUP BY ndc11 HAVING malformed OR products > 1
"""

_RELATED_NAMES = f"""(
SELECT request AS rxcui,
       list({clean("name")} ORDER BY place) FILTER (tty IN ('IN', 'PIN')) AS ingredients,
       list({clean("name")} ORDER BY place) FILTER (tty = 'BN') AS brands,
       list({clean("name")} ORDER BY place) FILTER (tty = 'DF') AS forms
FROM {_RELATED} GROUP BY request
)"""

INGREDIENT_DIMENSION = f"""
SELECT rxcui AS ingredient_rxcui,
       if(tty IS DISTINCT FROM 'IN' AND ingredients IS NOT NULL, ingredients[1], concept_name)
           AS generic_name,
       NULL::VARCHAR AS atc_class, 0 AS orphan_flag, 0 AS specialty_flag
FROM (SELECT DISTINCT rxcui FROM ({NAME_RESOLUTION}) WHERE rxcui IS NOT NULL)
LEFT JOIN ({CONCEPT_PROPERTIES}) USING (rxcui)
LEFT JOIN {_RELATED_NAMES} USING (rxcui)
"""

PRODUCT_DIMENSION = f"""
SELECT rxcui AS product_rxcui, ingredient_rxcui, tty AS rx_tty, concept_name AS preferred_name,
       CASE WHEN tty = 'SBD' THEN if(brands IS NULL, concept_name, brands[1]) END AS brand_name,
       if(tty = 'SBD', nullif(array_to_string(list_sort(list_distinct(ingredients)), '; '), ''),
          concept_name) AS generic_name,
       forms[1] AS dosage_form, NULL::VARCHAR AS route, strength
FROM (SELECT product_rxcui AS rxcui, ingredient_rxcui FROM {_FIRST_MATCHES})
LEFT JOIN ({CONCEPT_PROPERTIES}) USING (rxcui)
LEFT JOIN {_RELATED_NAMES} USING (rxcui)
"""

PACK_DIMENSION = f"""
SELECT ingredient_rxcui, product_rxcui, ndc11, NULL::VARCHAR AS pack_size, NULL::VARCHAR AS uom,
       NULL::DECIMAL(18, 4) AS units_per_pack, NULL::VARCHAR AS gtin, 0 AS refrigerated_flag,
       is_current
FROM {_FIRST_MATCHES} JOIN ({PACK_CODE_STATUS}) USING (product_rxcui)
"""

_CODES_PER_INGREDIENT = f"""(
SELECT ingredient_rxcui, count(DISTINCT ndc11) AS codes FROM ({PACK_DIMENSION}) GROUP BY ALL
)"""

INGREDIENT_RANKING = f"""
SELECT ingredient_rxcui, generic_name, coalesce(codes, 0) AS ndc_count,
       row_number() OVER (ORDER BY codes DESC NULLS LAST, ingredient_rxcui) AS position
FROM ({INGREDIENT_DIMENSION}) LEFT JOIN {_CODES_PER_INGREDIENT} USING (ingredient_rxcui)
"""

PRODUCT_SUMMARY = f"""
SELECT (row_number() OVER (ORDER BY name_id, position))::INTEGER AS sample_no, product.*,
       codes AS ndc_count
FROM ({PRODUCT_DIMENSION}) AS product
JOIN {_FIRST_MATCHES} USING (product_rxcui, ingredient_rxcui)
LEFT JOIN {_CODES_PER_INGREDIENT} USING (ingredient_rxcui)
QUALIFY sample_no <= 25
"""

NAME_YIELD = f"""
SELECT name_id, rxcui AS ingredient_rxcui, count(product_rxcui) AS products_found,
       (rxcui IS NOT NULL AND name_id = min(name_id) OVER (PARTITION BY rxcui))::BIGINT
           AS ingredients_added,
       count(*) FILTER (is_added) AS products_added,
       coalesce(sum(packs) FILTER (is_added), 0)::BIGINT AS packs_added
FROM ({NAME_RESOLUTION})
LEFT JOIN (
    SELECT *, name_id = min(name_id) OVER (PARTITION BY product_rxcui) AS is_added
    FROM ({NAME_EXPANSION})
) USING (name_id)
LEFT JOIN (SELECT product_rxcui, count(*) AS packs FROM ({PACK_CODE_STATUS}) GROUP BY ALL)
USING (product_rxcui)
GROUP BY name_id, rxcui
"""

UNANSWERED_REQUESTS = f"""
WITH names AS MATERIALIZED ({NAME_RESOLUTION}), found AS MATERIALIZED ({NAME_EXPANSION}),
resolved AS (FROM names WHERE rxcui IS NOT NULL),
needed (endpoint, request) AS (
    SELECT 'rxcui', drug_name FROM names
    UNION SELECT 'drugs', drug_name FROM resolved
    UNION SELECT unnest(['properties', 'allrelated']), rxcui FROM resolved
    UNION (
        SELECT 'drugs', name FROM {_RELATED} SEMI JOIN resolved ON rxcui = request WHERE tty = 'BN'
        QUALIFY row_number() OVER (PARTITION BY request ORDER BY place) <= 3
    )
    UNION SELECT 'drugs', unnest([lower(drug_name), upper(drug_name)]) FROM resolved
    ANTI JOIN (FROM found WHERE found_by NOT IN ('lower', 'upper')) USING (name_id)
    UNION SELECT unnest(['properties', 'allrelated', 'ndcs', 'allndcs']), product_rxcui FROM found
)
SELECT endpoint, request, count(DISTINCT response_id) AS calls,
       last(http_status ORDER BY response_id) AS last_status,
       CASE WHEN calls = 0 THEN 'never_asked'
            WHEN last_status NOT IN (200, 429, 500, 502, 503, 504) THEN 'refused'
            WHEN bool_or(http_status = 200) THEN 'broken_answer' ELSE 'failed' END AS reason,
       reason <> 'refused' AS worth_asking
FROM needed LEFT JOIN service_responses USING (endpoint, request)
WHERE request IS NOT NULL GROUP BY endpoint, request
HAVING json_valid(last(body ORDER BY response_id) FILTER (http_status = 200)) IS NOT true
"""

REACHABLE_CONCEPTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT request, id FROM {_RELATED} WHERE id <> '' AND tty IS DISTINCT FROM 'DF'
), reached (rxcui, hops, name_id) USING KEY (rxcui) AS (
    SELECT rxcui, 0, min(name_id) FROM ({NAME_RESOLUTION}) WHERE rxcui IS NOT NULL GROUP BY rxcui
    UNION ALL
    SELECT id, min(hops) + 1, min(name_id) FROM reached JOIN links ON request = rxcui
    WHERE id NOT IN (SELECT rxcui FROM recurring.reached) GROUP BY id
)
SELECT * FROM reached
"""

_NAMED_CONCEPTS = f"""(
SELECT request AS rxcui, answer->>'$.properties.tty' AS tty,
       {trim("answer->>'$.properties.name'")} AS name, {name_key("name")} AS concept_key
FROM {_latest_responses("properties")}
)"""

INGREDIENT_CROSSWALK = f"""
SELECT appl_no, product_no, ingredient_key, rxcui, tty
FROM (
    SELECT DISTINCT appl_no, product_no, {name_key("part")} AS ingredient_key
    FROM (SELECT *, unnest(string_split(ingredient, ';')) AS part FROM {CURRENT_PRODUCTS})
)
LEFT JOIN (SELECT * FROM {_NAMED_CONCEPTS} WHERE tty IN ('IN', 'PIN'))
  ON concept_key = ingredient_key
WHERE ingredient_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appl_no, product_no, ingredient_key ORDER BY tty, rxcui) = 1
"""

NAME_SUGGESTIONS = f"""
WITH unresolved AS MATERIALIZED (
    SELECT name_id, drug_name, {name_key("drug_name")} AS name_key
    FROM ({NAME_RESOLUTION}) WHERE rxcui IS NULL
), known AS MATERIALIZED (SELECT * FROM {_NAMED_CONCEPTS} WHERE tty IN ('IN', 'PIN', 'BN'))
SELECT name_id, drug_name, rxcui AS suggested_rxcui, name AS suggested_name,
       levenshtein(name_key, concept_key)::INTEGER AS distance
FROM unresolved LEFT JOIN known ON levenshtein(name_key, concept_key) <= 2
QUALIFY row_number() OVER (PARTITION BY name_id ORDER BY distance, rxcui) = 1
"""
