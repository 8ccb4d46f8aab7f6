"""DuckDB reference SQL for the generic queries over the star tables."""

from starmart.plans.sql_text import exact, r2, r2_mean

JOIN_FACT_PRODUCT_SQL = """
select f.source_sale_id, f.product_key, f.sale_quantity, f.sale_total_price,
       p.product_name, p.product_category, p.product_price, p.product_rating
from star_fact f join star_product p on f.product_key = p.product_key
"""

JOIN_SALE_SUPPLIER_PRICE_SQL = """
select f.source_sale_id, f.supplier_key, f.product_key, f.sale_total_price,
       s.supplier_name, s.supplier_country, p.product_price
from star_fact f
join star_supplier s on f.supplier_key = s.supplier_key
join star_product p on f.product_key = p.product_key
"""

MEAN_SALE_TOTAL_ON_ROWS_SQL = f"""
select source_sale_id, customer_key, sale_total_price,
       coalesce((select cast(sum({exact('sale_total_price')}) / count(sale_total_price) as double)
                 from star_fact), 0.0) as mean_sale_total
from star_fact
"""

UNITS_BY_STORE_SUPPLIER_SQL = """
select store_key, supplier_key, cast(sum(sale_quantity) as bigint) as total_quantity
from star_fact group by store_key, supplier_key
"""

SALES_PER_CUSTOMER_SQL = """
select customer_key, cast(count(*) as bigint) as orders_count from star_fact group by customer_key
"""

AVERAGE_CHECK_PER_STORE_SQL = f"""
select store_key, {r2_mean(f"sum({exact('sale_total_price')})", 'count(sale_total_price)')} as avg_check
from star_fact group by store_key
"""

LARGEST_SALE_PER_CUSTOMER_SQL = """
select customer_key, max(sale_total_price) as max_sale_total from star_fact group by customer_key
"""

PRODUCTS_PER_SUPPLIER_SQL = """
select supplier_key, cast(count(distinct product_key) as bigint) as products_count,
       cast(count(*) as bigint) as sales_count
from star_fact group by supplier_key
"""

QUANTITY_TOTAL_CORRELATION_SQL = """
with c as (select corr(sale_quantity, sale_total_price) as r, count(*) as n from star_fact
           where sale_quantity is not null and sale_total_price is not null)
select cast(case when n >= 2 and r is not null and not isnan(r) then r else 0.0 end as double)
       as quantity_total_correlation
from c
"""

AVERAGE_PRICE_PER_CATEGORY_SQL = f"""
select product_category, {r2_mean(f"sum({exact('product_price')})", 'count(product_price)')} as avg_price
from star_product group by product_category
"""

RATING_OR_ZERO_SQL = """
select product_key, product_rating, coalesce(product_rating, 0.0) as rating_or_zero from star_product
"""

RANK_PRODUCTS_BY_REVIEWS_SQL = """
select product_key, product_reviews,
       cast(rank() over (order by product_reviews desc nulls last) as bigint) as reviews_rank
from star_product
"""

RANK_PRODUCTS_BY_RATING_SQL = """
select product_key, product_rating,
       cast(rank() over (order by product_rating asc nulls first) as bigint) as rating_rank
from star_product
"""

CATEGORY_PRICE_TOTALS_SQL = f"""
select product_key, product_category,
       {r2(f"sum({exact('product_price')}) over (partition by product_category)")} as category_price_total
from star_product
"""

CUSTOMERS_PER_COUNTRY_ON_ROWS_SQL = """
select customer_key, customer_country,
       cast(count(*) over (partition by customer_country) as bigint) as customers_in_country
from star_customer
"""

MOST_EXPENSIVE_PRODUCTS_SQL = """
select product_key, product_name, product_price, price_rank from (
  select product_key, product_name, product_price,
         cast(rank() over (order by product_price desc nulls last) as bigint) as price_rank
  from star_product)
order by price_rank, product_key limit 20
"""

DAILY_REVENUE_SQL = f"""
select date_key, {r2(f"sum({exact('sale_total_price')})")} as daily_revenue
from star_fact where date_key is not null group by date_key
"""

PREVIOUS_DAY_REVENUE_SQL = f"""
select date_key, daily_revenue, lag(daily_revenue) over (order by date_key asc nulls first) as previous_revenue
from ({DAILY_REVENUE_SQL})
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
with l as (select date_key, daily_revenue,
                  coalesce(lag(daily_revenue) over (order by date_key asc nulls first), 0.0) as previous_revenue
           from ({DAILY_REVENUE_SQL}))
select date_key, daily_revenue, previous_revenue,
       {r2(f"{exact('daily_revenue')} - {exact('previous_revenue')}")} as revenue_delta
from l
"""
