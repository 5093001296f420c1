-- The typed contacts table: current version per id, dates parsed.
SELECT * FROM current_contacts
