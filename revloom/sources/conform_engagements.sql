-- The typed activities table: current version per (activity_type, id).
SELECT * FROM current_engagements
