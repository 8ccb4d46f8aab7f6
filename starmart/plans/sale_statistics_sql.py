"""DuckDB reference SQL for the statistics of single sales."""

from starmart.plans.sql_text import exact, r2_mean

SALE_QUANTILES_SQL = """
with sales as (
  select product_category, sale_total_price as total from star_fact join star_product using (product_key)
  where sale_total_price is not null)
select product_category, count(*) as sales_count, quantile_disc(total, 0.25) as lower_quartile,
       quantile_disc(total, 0.5) as median, quantile_disc(total, 0.75) as upper_quartile
from sales group by product_category
"""

PRICE_RESPONSE_SQL = f"""
with priced as (
  select product_key, sale_quantity, {r2_mean(exact("sale_total_price"), "sale_quantity")} as price
  from star_fact where sale_quantity > 0),
logs as (
  select product_category, f.product_key, ln(price) as a, ln(sale_quantity) as b
  from priced f join star_product p on f.product_key = p.product_key where price > 0),
centred as (
  select product_category, product_key, min(a) over w < max(a) over w as varied,
         a - avg(a) over w as x, b - avg(b) over w as y
  from logs window w as (partition by product_key)),
fitted as (
  select product_category, count(*) as n, count(distinct product_key) as p,
         case when bool_or(varied) then sum(x * y) / sum(x * x) end as slope, sum(x * x) as xx
  from centred group by product_category)
select c.product_category, any_value(n) as sales_count, any_value(p) as products_count, any_value(slope) as elasticity,
       case when any_value(n - p) > 1 then sqrt(sum((y - slope * x) ** 2) / any_value(n - p - 1) / any_value(xx)) end as standard_error
from centred c join fitted f on c.product_category is not distinct from f.product_category
group by c.product_category
"""
