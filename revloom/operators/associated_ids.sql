-- Each deal's distinct linked contact ids, ascending.
SELECT d.id, coalesce(l.to_ids, []::BIGINT[]) AS to_ids
FROM current_deals d LEFT JOIN (
  SELECT from_id, list_sort(list(DISTINCT to_id)) AS to_ids FROM associations
  WHERE from_type = 'deals' AND to_type = 'contacts' GROUP BY from_id) l ON d.id = l.from_id
