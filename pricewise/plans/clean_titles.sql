-- Titles with entities decoded once (ampersand last) and the literal character-stripping result.
WITH lines AS (SELECT DISTINCT source_file, line_no, product_title FROM listing_rows)
SELECT source_file, line_no,
  replace(replace(replace(replace(replace(replace(product_title, '&#x27;', ''''), '&#39;', ''''), '&quot;', '"'),
          '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS title,
  regexp_replace(product_title, '[&amp;#x27]', '', 'g') AS title_literal
FROM lines
