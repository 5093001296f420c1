-- The typed deals table: current version per id, properties typed.
SELECT * FROM current_deals
