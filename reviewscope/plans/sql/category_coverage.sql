WITH t AS (SELECT DISTINCT product_category_name FROM category_translation WHERE product_category_name_english IS NOT NULL),
c AS (SELECT CASE WHEN p.product_category_name IS NULL THEN 'uncategorized'
                  WHEN t.product_category_name IS NOT NULL THEN 'translated' ELSE 'untranslated' END AS coverage
      FROM products p LEFT JOIN t USING (product_category_name)),
k AS (SELECT * FROM (VALUES ('translated'), ('untranslated'), ('uncategorized')) v(coverage)),
n AS (SELECT count(*) AS total FROM products)
SELECT k.coverage, CAST(count(c.coverage) AS BIGINT) AS products, CASE WHEN (any_value(n.total)) > 0 THEN CAST(CAST((20000*(count(c.coverage)) + (any_value(n.total))) // (2*(any_value(n.total))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS percentage
FROM k LEFT JOIN c USING (coverage) CROSS JOIN n GROUP BY k.coverage
