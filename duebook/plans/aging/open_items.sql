-- uses: attach_aging
SELECT COLUMNS(lambda name: name <> 'oa' AND name NOT LIKE 'age%'),
    oa::DECIMAL(19, 2) AS oa, age_days, COLUMNS('^age_[0-9o]')::DECIMAL(19, 2)
FROM attach_aging
WHERE CASE sign(doc_total) WHEN 1 THEN oa >= 1 WHEN -1 THEN oa < 0 END
