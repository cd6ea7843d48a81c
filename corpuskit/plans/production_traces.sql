-- Traces of the paper-agent-prod endpoint in two experiments.
SELECT trace_id, request_id FROM traces
WHERE map_extract_value(tags, 'model_serving_endpoint_name') = 'paper-agent-prod'
  AND experiment_id IN ('1000000', '1000037')
