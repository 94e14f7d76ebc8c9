-- Delivered order lines, each with its buyer and value.
SELECT * EXCLUDE (cents), cents / 100 AS line_value FROM delivered_lines
