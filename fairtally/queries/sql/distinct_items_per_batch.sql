-- Every item once per batch.
SELECT DISTINCT batch_id, item FROM item_arrivals WHERE item IS NOT NULL
