-- uses: unfiltered_items
SELECT * EXCLUDE (item_type) REPLACE (oa::DECIMAL(19, 2) AS oa) FROM unfiltered_items WHERE item_type = 'credit'
