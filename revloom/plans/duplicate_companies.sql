-- Companies linked by equal names or domains, directly or through others.
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, name, domain FROM (
  WITH RECURSIVE accounts AS (
    SELECT id, name, domain FROM companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
  ), keys AS (
    SELECT id, 'n' || lower(trim(name)) AS k FROM accounts WHERE trim(name) <> ''
    UNION SELECT id, 'd' || regexp_replace(lower(trim(domain)), '^www\.', '') FROM accounts WHERE regexp_replace(lower(trim(domain)), '^www\.', '') <> ''
  ), links AS (
    SELECT DISTINCT x.id AS a, y.id AS b FROM keys x JOIN keys y USING (k)
  ), reached AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
  )
  SELECT id, min(b) AS group_id, any_value(name) AS name, any_value(domain) AS domain FROM accounts JOIN reached ON a = id GROUP BY id HAVING count(*) > 1
)
