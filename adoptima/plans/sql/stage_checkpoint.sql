-- The checkpoint reads back exactly the cleaned sales rows.
SELECT * FROM @extract_sales@
