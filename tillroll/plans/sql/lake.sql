-- Standardized, Silver and Gold tables over the five raw extracts, written
-- as plain SQL common table expressions.  Queries in this folder are
-- appended after these definitions.
std_categories AS (
    SELECT lower(trim(category_id, ' ')) AS category_id,
           lower(trim(category_name, ' ')) AS category_name
    FROM categories
),
std_products AS (
    SELECT lower(trim(product_id, ' ')) AS product_id,
           lower(trim(product_name, ' ')) AS product_name,
           lower(trim(category_id, ' ')) AS category_id,
           COALESCE(
               CASE WHEN regexp_matches(launch_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_strptime(launch_date, '%Y-%m-%d')::DATE END,
               CASE WHEN regexp_matches(launch_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                    THEN try_strptime(launch_date, '%d-%m-%Y')::DATE END) AS launch_date,
           (CASE WHEN regexp_matches(price, '^[^0-9]*-') THEN -1 ELSE 1 END
            * TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(38, 18)))::DOUBLE AS price
    FROM products
),
std_stores AS (
    SELECT lower(trim(store_id, ' ')) AS store_id,
           lower(trim(store_name, ' ')) AS store_name,
           lower(trim(city, ' ')) AS city,
           lower(trim(country, ' ')) AS country
    FROM stores
),
std_sales AS (
    SELECT lower(trim(sale_id, ' ')) AS sale_id,
           COALESCE(
               CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END,
               CASE WHEN regexp_matches(sale_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                    THEN try_strptime(sale_date, '%d-%m-%Y')::DATE END) AS sale_date,
           lower(trim(store_id, ' ')) AS store_id,
           lower(trim(product_id, ' ')) AS product_id,
           TRY_CAST(trunc(CASE WHEN regexp_matches(quantity, '^[^0-9]*-') THEN -1 ELSE 1 END
                * TRY_CAST(regexp_replace(quantity, '[^0-9.]', '', 'g') AS DECIMAL(38, 18))) AS INTEGER) AS quantity,
           loaded_at
    FROM sale_txns
),
std_claims AS (
    SELECT lower(trim(claim_id, ' ')) AS claim_id,
           COALESCE(
               CASE WHEN regexp_matches(claim_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_strptime(claim_date, '%Y-%m-%d')::DATE END,
               CASE WHEN regexp_matches(claim_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                    THEN try_strptime(claim_date, '%d-%m-%Y')::DATE END) AS claim_date,
           lower(trim(sale_id, ' ')) AS sale_id,
           lower(trim(repair_status, ' ')) AS repair_status,
           loaded_at
    FROM warranty_claims
),
silver_category AS (
    SELECT category_id, category_name
    FROM (SELECT *, row_number() OVER (PARTITION BY category_id
                                       ORDER BY category_name ASC NULLS LAST) AS rn
          FROM std_categories)
    WHERE rn = 1 AND category_id IS NOT NULL
),
products_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY product_name ASC NULLS LAST, category_id ASC NULLS LAST,
                                          launch_date ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM std_products
),
products_dedup AS (
    SELECT product_id, product_name, category_id, launch_date, price
    FROM products_ranked WHERE rn = 1 AND product_id IS NOT NULL
),
products_pre AS (
    SELECT product_id,
           COALESCE(product_name, 'unknown') AS product_name,
           category_id,
           launch_date,
           COALESCE(price, (SELECT round(median(price)::DECIMAL(24, 3), 2)::DOUBLE FROM products_dedup)) AS price,
           CASE WHEN launch_date IS NULL THEN 1 ELSE 0 END AS missing_launch_date_flag
    FROM products_dedup
),
silver_products AS (
    SELECT * FROM products_pre
    WHERE category_id IN (SELECT category_id FROM silver_category)
),
stores_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id
                                 ORDER BY store_name ASC NULLS LAST, city ASC NULLS LAST,
                                          country ASC NULLS LAST) AS rn
    FROM std_stores
),
silver_stores AS (
    SELECT store_id, COALESCE(store_name, 'unknown') AS store_name, city,
           COALESCE(country, 'unknown') AS country
    FROM stores_ranked WHERE rn = 1 AND store_id IS NOT NULL
),
sales_keyed AS (
    SELECT *,
           CASE WHEN quantity IS NULL THEN 1 ELSE 0 END AS quantity_missing_flag,
           CASE WHEN sale_date IS NULL THEN 1 ELSE 0 END AS sale_date_missing_flag,
           row_number() OVER (PARTITION BY sale_id, product_id
                              ORDER BY loaded_at DESC, sale_date ASC NULLS LAST, store_id ASC NULLS LAST,
                                       quantity ASC NULLS LAST) AS rn
    FROM std_sales
    WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
),
sales_pre AS (
    SELECT sale_id, sale_date, store_id, product_id, COALESCE(quantity, 0) AS quantity, loaded_at,
           quantity_missing_flag, sale_date_missing_flag
    FROM sales_keyed WHERE rn = 1
),
silver_sales AS (
    SELECT * FROM sales_pre
    WHERE product_id IN (SELECT product_id FROM silver_products)
      AND store_id IN (SELECT store_id FROM silver_stores)
),
claims_keyed AS (
    SELECT *,
           row_number() OVER (PARTITION BY claim_id
                              ORDER BY loaded_at DESC, claim_date ASC NULLS LAST, sale_id ASC NULLS LAST,
                                       repair_status ASC NULLS LAST) AS rn
    FROM std_claims
    WHERE claim_id IS NOT NULL AND sale_id IS NOT NULL
),
claims_pre AS (
    SELECT claim_id, claim_date, sale_id, COALESCE(repair_status, 'unknown') AS repair_status, loaded_at,
           CASE WHEN claim_date IS NULL THEN 1 ELSE 0 END AS missing_claim_date_flag
    FROM claims_keyed WHERE rn = 1
),
silver_warranty AS (
    SELECT * FROM claims_pre WHERE sale_id IN (SELECT sale_id FROM silver_sales)
),
sales_rev AS (
    SELECT s.*, CAST(s.quantity AS DECIMAL(10, 0)) * CAST(p.price AS DECIMAL(22, 4)) AS rev
    FROM silver_sales s LEFT JOIN silver_products p ON s.product_id = p.product_id
),
gold_sales AS (
    SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at,
           quantity_missing_flag, sale_date_missing_flag,
           rev::DOUBLE AS total_revenue,
           CASE WHEN quantity > 0 THEN 'sale' WHEN quantity < 0 THEN 'return' END AS txn_type,
           CASE WHEN rev > 3000 THEN 'high' WHEN rev > 750 THEN 'medium' WHEN rev > 0 THEN 'low'
                WHEN rev < 0 THEN 'negative' END AS rev_bucket,
           (sum(rev) OVER (PARTITION BY sale_date ORDER BY sale_id, product_id
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::DOUBLE AS rolling_7_day_rev
    FROM sales_rev
),
gold_products AS (
    SELECT *,
           CASE WHEN price > 1500 THEN 'premium' WHEN price > 500 THEN 'midrange' WHEN price > 0 THEN 'budget'
           END AS price_bucket,
           CAST(year(current_date) - year(launch_date) AS INTEGER) AS product_age_yrs
    FROM silver_products
),
store_rev AS (
    SELECT store_id, sum(rev)::DOUBLE AS total_store_revenue FROM sales_rev GROUP BY store_id
),
stores_region AS (
    SELECT st.*,
           CASE WHEN country IN ('australia', 'china', 'japan', 'singapore', 'south korea', 'taiwan', 'thailand')
                     THEN 'APAC'
                WHEN country IN ('austria', 'france', 'germany', 'italy', 'netherlands', 'spain', 'united kingdom')
                     THEN 'EU'
                WHEN country IN ('canada', 'mexico', 'united states') THEN 'NA'
                WHEN country = 'colombia' THEN 'SA'
                WHEN country = 'uae' THEN 'ME'
                WHEN country = 'unknown' THEN 'UNKNOWN' END AS store_region,
           r.total_store_revenue
    FROM silver_stores st LEFT JOIN store_rev r ON st.store_id = r.store_id
),
gold_stores AS (
    SELECT store_id, store_name, city, country, store_region, total_store_revenue,
           CAST(rank() OVER (PARTITION BY store_region ORDER BY total_store_revenue DESC NULLS LAST) AS INTEGER)
               AS rank_by_region
    FROM stores_region
),
warranty_lines AS (
    SELECT w.*, g.product_id, CAST(date_diff('day', g.sale_date, w.claim_date) AS INTEGER) AS days_to_claim
    FROM silver_warranty w JOIN gold_sales g ON w.sale_id = g.sale_id
),
product_lines AS (
    SELECT product_id, count(*) AS n_lines FROM gold_sales GROUP BY product_id
),
gold_warranty AS (
    SELECT claim_id, claim_date, sale_id, repair_status, loaded_at, missing_claim_date_flag, wl.product_id,
           days_to_claim,
           CASE WHEN days_to_claim > 0 AND days_to_claim < 90 THEN 1 ELSE 0 END AS is_early_failure,
           ((2000 * count(*) OVER (PARTITION BY wl.product_id) + pl.n_lines) // (2 * pl.n_lines)) / 10.0
               AS claim_pct_per_product
    FROM warranty_lines wl JOIN product_lines pl ON wl.product_id = pl.product_id
)
