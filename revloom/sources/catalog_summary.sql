-- Per object type: custom flag, declared property count, first ten names, stage chains, owner count and link pairs.
SELECT t.object_type, starts_with(t.object_type, '2-') AS is_custom,
  coalesce(p.property_count, 0)::BIGINT AS property_count,
  coalesce(p.first_properties, []::VARCHAR[]) AS first_properties,
  coalesce(c.stage_chains, []::VARCHAR[]) AS stage_chains,
  (SELECT count(DISTINCT owner_id) FROM owners)::BIGINT AS owner_count,
  (SELECT list_sort(list(DISTINCT from_type || '->' || to_type)) FROM associations) AS link_pairs
FROM (SELECT object_type FROM property_defs UNION SELECT object_type FROM stage_defs) t
LEFT JOIN (SELECT object_type, count(DISTINCT name) AS property_count, list_sort(list(DISTINCT name))[1:10] AS first_properties
           FROM property_defs GROUP BY 1) p USING (object_type)
LEFT JOIN (SELECT object_type, list(chain ORDER BY pipeline_order, pipeline_id) AS stage_chains
           FROM (SELECT object_type, pipeline_id, pipeline_order,
                   pipeline_label || ': ' || string_agg(label, ' > ' ORDER BY display_order, source_order) AS chain
                 FROM stage_defs GROUP BY object_type, pipeline_id, pipeline_label, pipeline_order)
           GROUP BY 1) c USING (object_type)
