SELECT product_category_name, product_category_name_english FROM category_translation
UNION ALL
SELECT DISTINCT product_category_name, CAST(NULL AS VARCHAR) FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
