-- A resumed run returns what an uninterrupted run returns.
SELECT * FROM @best_pressure@
