-- uses: reportable_items, customer_listings
WITH located AS (
    SELECT i.*, (
        SELECT min(sales_region) FROM customer_listings c WHERE c.acct_no = i.acct_no AND c.sub_code = i.sub_code
    ) AS sales_region
    FROM reportable_items i
)
SELECT
    (3 - grouping(company_no) - grouping(sales_region) - grouping(salesperson))::INT AS detail_level,
    company_no, sales_region, salesperson, count(*) AS item_count, sum(COLUMNS('^(oa|age_[0-9o].*)$'))
FROM located
GROUP BY ROLLUP (company_no, sales_region, salesperson)
HAVING count(*) > 0
