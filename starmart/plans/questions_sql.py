"""DuckDB reference SQL for the business questions."""

from starmart.plans.marts_sql import (
    CUSTOMER_TOTALS_SQL,
    MONTHLY_TOTALS_SQL,
    PRODUCT_TOTALS_SQL,
    REPORT_CUSTOMER_SALES_SQL,
    REPORT_PRODUCT_QUALITY_SQL,
    REPORT_PRODUCT_SALES_SQL,
    REPORT_STORE_SALES_SQL,
    REPORT_SUPPLIER_SALES_SQL,
    REPORT_TIME_SALES_SQL,
    STORE_TOTALS_SQL,
    SUPPLIER_TOTALS_SQL,
    RATING_SALES_CORRELATION_SQL,
)
from starmart.plans.sql_text import exact, r2

TOP_PRODUCTS_SQL = f"""
select product_key, product_name, product_category, total_quantity, total_revenue, product_sales_rank
from ({REPORT_PRODUCT_SALES_SQL}) order by product_sales_rank, product_key limit 10
"""

REVENUE_BY_CATEGORY_SQL = f"""
select product_category, {r2(f"sum({exact('total_revenue')})")} as category_revenue,
       cast(count(*) as bigint) as products_count
from ({PRODUCT_TOTALS_SQL}) group by product_category
"""

PRODUCT_RATINGS_SQL = f"""
select product_key, product_name, avg_rating, reviews_count from ({PRODUCT_TOTALS_SQL})
"""

TOP_CUSTOMERS_SQL = f"""
select customer_key, customer_first_name, customer_last_name, customer_email, customer_country,
       total_purchases, customer_revenue_rank
from ({REPORT_CUSTOMER_SALES_SQL}) order by customer_revenue_rank, customer_key limit 10
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
select customer_country, cast(count(*) as bigint) as customers_count
from ({CUSTOMER_TOTALS_SQL}) group by customer_country
"""

CUSTOMER_AVG_CHECK_SQL = f"""
select customer_key, orders_count, avg_check from ({CUSTOMER_TOTALS_SQL})
"""

RATING_EXTREMES_SQL = f"""
select product_key, product_name, avg_rating, highest_rating_rank, lowest_rating_rank
from ({REPORT_PRODUCT_QUALITY_SQL}) where highest_rating_rank = 1 or lowest_rating_rank = 1
"""

RATING_SALES_CORRELATION_ONLY_SQL = RATING_SALES_CORRELATION_SQL

MOST_REVIEWED_SQL = f"""
select product_key, product_name, reviews_count, reviews_rank
from ({REPORT_PRODUCT_QUALITY_SQL}) order by reviews_rank, product_key limit 10
"""

SALES_TRENDS_SQL = f"""
select year, month, total_revenue, orders_count from ({MONTHLY_TOTALS_SQL}) where month is not null
union all
select cast(d.year as integer) as year, cast(null as integer) as month,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
       cast(count(*) as bigint) as orders_count
from star_fact f join star_date d on f.date_key = d.date_key
group by d.year
"""

PERIOD_COMPARISON_SQL = f"""
select year, month, total_revenue, previous_month_revenue, revenue_delta from ({REPORT_TIME_SALES_SQL})
"""

MONTHLY_AVG_ORDER_SQL = f"""
select year, month, orders_count, avg_order_amount from ({MONTHLY_TOTALS_SQL})
"""

TOP_STORES_SQL = f"""
select store_key, store_name, store_city, store_country, total_revenue, store_revenue_rank
from ({REPORT_STORE_SALES_SQL}) order by store_revenue_rank, store_key limit 5
"""

SALES_BY_CITY_COUNTRY_SQL = f"""
select store_city, store_country, {r2(f"sum({exact('total_revenue')})")} as city_country_revenue,
       cast(count(*) as bigint) as stores_count, cast(sum(orders_count) as bigint) as orders_count
from ({STORE_TOTALS_SQL}) group by store_city, store_country
"""

STORE_AVG_CHECK_SQL = f"""
select store_key, store_name, orders_count, avg_check from ({STORE_TOTALS_SQL})
"""

TOP_SUPPLIERS_SQL = f"""
select supplier_key, supplier_name, supplier_country, total_revenue, supplier_revenue_rank
from ({REPORT_SUPPLIER_SALES_SQL}) order by supplier_revenue_rank, supplier_key limit 5
"""

SUPPLIER_AVG_PRICE_SQL = f"""
select supplier_key, supplier_name, products_count, avg_product_price from ({SUPPLIER_TOTALS_SQL})
"""

SALES_BY_SUPPLIER_COUNTRY_SQL = f"""
select supplier_country, {r2(f"sum({exact('total_revenue')})")} as supplier_country_revenue,
       cast(count(*) as bigint) as suppliers_count
from ({SUPPLIER_TOTALS_SQL}) group by supplier_country
"""
