-- Once every load has streamed in, the kept rows equal the batch extract.
SELECT * FROM @extract_advertising@
