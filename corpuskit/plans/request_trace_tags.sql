-- Trace tags and metadata of every served request; null and empty values left out.
WITH req AS (
    SELECT * FROM inference_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
, dep AS (
    SELECT * FROM deployments QUALIFY row_number() OVER (PARTITION BY endpoint_name, model_version) = 1
)
SELECT r.request_id,
       map_from_entries(list_filter(
           [{'k': 'model_serving_endpoint_name', 'v': r.endpoint_name}, {'k': 'model_version', 'v': r.model_version},
            {'k': 'git_sha', 'v': d.git_sha}],
           lambda e: e.v IS NOT NULL AND e.v <> '')) AS tags,
       map_from_entries(list_filter([{'k': 'session_id', 'v': r.session_id}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS metadata
FROM req r LEFT JOIN dep d ON r.endpoint_name = d.endpoint_name AND r.model_version = d.model_version
