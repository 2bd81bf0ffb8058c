"""DuckDB batch queries that produce the same final tables as the streaming jobs."""

from materia.plans.approved.sql import APPLICATION_DIMENSION
from materia.plans.sql import HAS_PRODUCT_KEY, PATENTS, PRODUCTS

APPLICATION_ROLLUP = f"""
SELECT * EXCLUDE (last_update_date)
FROM ({APPLICATION_DIMENSION})
JOIN (
    SELECT appl_no, count(*) AS product_rows, max(release_date) AS last_release
    FROM {PRODUCTS} GROUP BY ALL
) USING (appl_no)
"""

ORPHAN_STATUS = f"""
SELECT *, CASE WHEN first_product_at IS NULL THEN 'orphan'
               WHEN first_product_at > first_patent_at + INTERVAL 168 HOURS THEN 'late'
               ELSE 'matched' END AS status
FROM (SELECT appl_no, product_no, min(received_at) AS first_patent_at FROM {PATENTS} GROUP BY ALL)
LEFT JOIN (
    SELECT appl_no, product_no, min(received_at) AS first_product_at FROM {PRODUCTS} GROUP BY ALL
) USING (appl_no, product_no)
WHERE {HAS_PRODUCT_KEY}
"""

TRACKED_PACK_CODES = """
SELECT request AS product_rxcui, replace(code, '-', '') AS ndc11,
       (max(response_id) = max(latest))::INTEGER AS is_current,
       min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM (
    SELECT request, response_id, max(response_id) OVER (PARTITION BY request) AS latest,
           unnest(try_cast(body AS JSON)->>'$.ndcGroup.ndcList.ndc[*]') AS code
    FROM service_responses WHERE endpoint = 'ndcs' AND http_status = 200 AND json_valid(body)
)
WHERE code IS NOT NULL GROUP BY ALL
"""

SERVICE_HEALTH = """
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (http_status = 200 AND json_valid(body)) AS ok,
       count(*) FILTER (http_status = 200) - ok AS broken,
       count(*) FILTER (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504))
           AS retryable,
       calls - ok - broken - retryable AS refused
FROM (SELECT DISTINCT * FROM service_responses) GROUP BY endpoint, hour_start
"""
