-- Conformed stages for reference SQL in DuckDB: current version per key, properties typed.
stages AS (
  SELECT object_type, pipeline_id, pipeline_label, pipeline_order, stage_id, label, display_order,
    coalesce(CASE WHEN regexp_full_match(probability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(probability AS DECIMAL(28,6)) END, 0)::DOUBLE AS probability,
    coalesce(lower(is_closed) = 'true', false) AS is_closed,
    coalesce(lower(is_won) = 'true', false) AS is_won,
    source_order
  FROM stage_defs
)
