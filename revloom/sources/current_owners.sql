-- Conformed owners for reference SQL in DuckDB: current version per key, properties typed.
current_owners AS (
  SELECT owner_id, email, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
    coalesce(teams, []::VARCHAR[]) AS teams,
    CASE WHEN regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^\s+|\s+$', '', 'g') <> ''
      THEN regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^\s+|\s+$', '', 'g') ELSE email END AS full_name
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY updated_at DESC) AS rn FROM owners) WHERE rn = 1
)
