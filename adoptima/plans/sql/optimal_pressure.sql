-- One seller's run: every extract key includes customer_key, so it equals the
-- all-seller result restricted to that seller.
SELECT * FROM @best_pressure@ WHERE customer_key = 'SL4410327'
