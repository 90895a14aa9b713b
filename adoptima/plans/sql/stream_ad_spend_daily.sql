-- Once every load has streamed in, the kept totals equal the batch report.
SELECT * FROM @ad_spend_daily@
