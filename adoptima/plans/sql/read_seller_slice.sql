-- Every sales row of one seller, as stored.
SELECT * FROM sales_funnel WHERE customer_key = 'SL4410327'
