-- The export reads back exactly the stored rows.
SELECT * FROM recommendations
