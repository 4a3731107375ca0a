-- Seeded hash split of every current listing's key.
SELECT DISTINCT asin,
  CASE WHEN CAST('0x' || substr(md5('42:' || asin), 1, 8) AS BIGINT) % 10000 < 2000 THEN 'test' ELSE 'train' END AS split
FROM listing_rows
WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
