-- The owner dimension with display names.
SELECT * FROM current_owners
