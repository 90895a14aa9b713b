-- Once every sales row has streamed in, the kept totals equal the batch report.
SELECT * FROM @funnel_daily@
