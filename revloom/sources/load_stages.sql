-- The stage dimension with typed probabilities and flags.
SELECT * FROM stages
