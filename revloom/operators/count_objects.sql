-- Number of deals matching the example filter groups.
SELECT count(*)::BIGINT AS record_count FROM current_deals WHERE (pipeline = 'default' AND amount >= 10000) OR dealstage IN ('closedwon', '7741207') OR coalesce(regexp_matches(closed_lost_reason, '(?i)(^|[^\pL\pN_])price($|[^\pL\pN_])'), false)
