-- The database must give back what it was given.
SELECT * FROM rel_mutation
