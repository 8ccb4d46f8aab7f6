"""DuckDB reference SQL for the six marts, written join-first with SQL windows."""

from starmart.plans.sql_text import exact, r2, r2_mean

PRODUCT_TOTALS_SQL = f"""
select f.product_key, p.product_name, p.product_category,
       cast(sum(f.sale_quantity) as bigint) as total_quantity,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
       cast(count(*) as bigint) as sales_count,
       {r2_mean(f"sum({exact('p.product_rating')})", 'count(p.product_rating)')} as avg_rating,
       cast(max(p.product_reviews) as integer) as reviews_count
from star_fact f join star_product p on f.product_key = p.product_key
group by f.product_key, p.product_name, p.product_category
"""

REPORT_PRODUCT_SALES_SQL = f"""
with t as ({PRODUCT_TOTALS_SQL})
select product_key, product_name, product_category, total_quantity, total_revenue, sales_count,
       avg_rating, reviews_count,
       cast(rank() over (order by total_quantity desc nulls last) as bigint) as product_sales_rank,
       {r2(f"sum({exact('total_revenue')}) over (partition by product_category)")} as category_revenue
from t
"""

CUSTOMER_TOTALS_SQL = f"""
select f.customer_key, c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_country,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_purchases,
       cast(count(*) as bigint) as orders_count,
       {r2_mean(f"sum({exact('f.sale_total_price')})", 'count(f.sale_total_price)')} as avg_check
from star_fact f join star_customer c on f.customer_key = c.customer_key
group by f.customer_key, c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_country
"""

REPORT_CUSTOMER_SALES_SQL = f"""
with t as ({CUSTOMER_TOTALS_SQL})
select *,
       cast(rank() over (order by total_purchases desc nulls last) as bigint) as customer_revenue_rank,
       cast(count(*) over (partition by customer_country) as bigint) as customers_in_country
from t
"""

MONTHLY_TOTALS_SQL = f"""
select cast(d.year as integer) as year, cast(d.month as integer) as month,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
       cast(count(*) as bigint) as orders_count,
       {r2_mean(f"sum({exact('f.sale_total_price')})", 'count(f.sale_total_price)')} as avg_order_amount
from star_fact f join star_date d on f.date_key = d.date_key
group by d.year, d.month
"""

REPORT_TIME_SALES_SQL = f"""
with t as ({MONTHLY_TOTALS_SQL}),
l as (select *, coalesce(lag(total_revenue) over (order by year asc nulls first, month asc nulls first), 0.0) as previous_month_revenue from t)
select year, month, total_revenue, orders_count, avg_order_amount, previous_month_revenue,
       {r2(f"{exact('total_revenue')} - {exact('previous_month_revenue')}")} as revenue_delta
from l
"""

STORE_TOTALS_SQL = f"""
select f.store_key, s.store_name, s.store_city, s.store_country,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
       cast(count(*) as bigint) as orders_count,
       {r2_mean(f"sum({exact('f.sale_total_price')})", 'count(f.sale_total_price)')} as avg_check
from star_fact f join star_store s on f.store_key = s.store_key
group by f.store_key, s.store_name, s.store_city, s.store_country
"""

REPORT_STORE_SALES_SQL = f"""
with t as ({STORE_TOTALS_SQL})
select *,
       cast(rank() over (order by total_revenue desc nulls last) as bigint) as store_revenue_rank,
       {r2(f"sum({exact('total_revenue')}) over (partition by store_city, store_country)")} as city_country_revenue
from t
"""

SUPPLIER_TOTALS_SQL = f"""
select f.supplier_key, s.supplier_name, s.supplier_city, s.supplier_country,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
       cast(count(distinct f.product_key) as bigint) as products_count,
       {r2_mean(f"sum({exact('p.product_price')})", 'count(p.product_price)')} as avg_product_price
from star_fact f
join star_supplier s on f.supplier_key = s.supplier_key
join (select product_key, product_price from star_product) p on f.product_key = p.product_key
group by f.supplier_key, s.supplier_name, s.supplier_city, s.supplier_country
"""

REPORT_SUPPLIER_SALES_SQL = f"""
with t as ({SUPPLIER_TOTALS_SQL})
select *,
       cast(rank() over (order by total_revenue desc nulls last) as bigint) as supplier_revenue_rank,
       {r2(f"sum({exact('total_revenue')}) over (partition by supplier_country)")} as supplier_country_revenue
from t
"""

RATING_SALES_CORRELATION_SQL = f"""
with t as ({PRODUCT_TOTALS_SQL}),
c as (select corr(avg_rating, total_quantity) as r, count(*) as n
      from t where avg_rating is not null and total_quantity is not null)
select cast(case when n >= 2 and r is not null and not isnan(r) then r else 0.0 end as double)
       as rating_sales_correlation
from c
"""

REPORT_PRODUCT_QUALITY_SQL = f"""
with t as ({PRODUCT_TOTALS_SQL})
select product_key, product_name, product_category, avg_rating, reviews_count, total_quantity, total_revenue,
       cast(rank() over (order by avg_rating desc nulls last) as bigint) as highest_rating_rank,
       cast(rank() over (order by avg_rating asc nulls first) as bigint) as lowest_rating_rank,
       cast(rank() over (order by reviews_count desc nulls last) as bigint) as reviews_rank,
       (select rating_sales_correlation from ({RATING_SALES_CORRELATION_SQL})) as rating_sales_correlation
from t
"""

REPORT_SELLER_SALES_SQL = f"""
with t as (
  select f.seller_key, s.seller_first_name, s.seller_last_name, s.seller_country,
         {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
         cast(count(*) as bigint) as orders_count,
         {r2_mean(f"sum({exact('f.sale_total_price')})", 'count(f.sale_total_price)')} as avg_check
  from star_fact f join star_seller s on f.seller_key = s.seller_key
  group by f.seller_key, s.seller_first_name, s.seller_last_name, s.seller_country)
select *, cast(rank() over (order by total_revenue desc nulls last) as bigint) as seller_revenue_rank from t
"""

PET_CATEGORY_SALES_SQL = f"""
select p.pet_category, cast(d.year as integer) as year,
       {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
       cast(sum(f.sale_quantity) as bigint) as total_quantity,
       cast(count(*) as bigint) as sales_count
from star_fact f
join star_product p on f.product_key = p.product_key
join star_date d on f.date_key = d.date_key
group by p.pet_category, d.year
"""

STORE_MONTHLY_SALES_SQL = f"""
with t as (
  select f.store_key, s.store_name, cast(d.year as integer) as year, cast(d.month as integer) as month,
         {r2(f"sum({exact('f.sale_total_price')})")} as total_revenue,
         cast(count(*) as bigint) as orders_count
  from star_fact f
  join star_date d on f.date_key = d.date_key
  join star_store s on f.store_key = s.store_key
  group by f.store_key, s.store_name, d.year, d.month),
l as (select *, coalesce(lag(total_revenue) over (partition by store_key order by year asc nulls first,
                                                  month asc nulls first), 0.0) as previous_month_revenue
      from t)
select store_key, store_name, year, month, total_revenue, orders_count, previous_month_revenue,
       {r2(f"{exact('total_revenue')} - {exact('previous_month_revenue')}")} as revenue_delta
from l
"""
