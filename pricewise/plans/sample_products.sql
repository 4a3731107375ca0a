-- The five current listings whose seeded key hash sorts lowest.
SELECT asin, product_title, md5('42:' || asin) AS hash
FROM listing_rows
WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
ORDER BY hash, asin LIMIT 5
