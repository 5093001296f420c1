-- Activities of 2025 with the date that placed them and whether their type fell back.
SELECT activity_type, id, hs_owner_id, activity_at, used_fallback FROM period_activities
