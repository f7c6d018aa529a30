-- Every item once.
SELECT DISTINCT item FROM item_arrivals WHERE item IS NOT NULL
