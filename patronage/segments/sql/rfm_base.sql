-- Every buyer's recency, number of orders and spend.
SELECT * EXCLUDE (cents), cents / 100 AS monetary FROM buyer_measures
