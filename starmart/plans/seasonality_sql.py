"""DuckDB reference SQL for the seasonal split of category revenue."""

from starmart.plans.sql_text import exact, r2

SALES_SEASONALITY_SQL = f"""
with sales as (
  select product_category, cast(date_trunc('month', full_date) as date) as month, sale_total_price
  from star_fact f join star_date d on f.date_key = d.date_key join star_product p on f.product_key = p.product_key
  where full_date is not null),
months as (
  select cast(unnest(generate_series(min(month), max(month), interval 1 month)) as date) as month from sales),
rows as (
  select c.product_category, m.month, coalesce({r2(f"sum({exact('s.sale_total_price')})")}, 0.0) as revenue
  from (select distinct product_category from sales) c cross join months m
  left join sales s on s.product_category is not distinct from c.product_category and s.month = m.month
  group by c.product_category, m.month),
trends as (
  select r.product_category, r.month, r.revenue,
         (select case when count(*) = 13 then sum(
             n.revenue * case when n.month in (r.month - interval 6 month, r.month + interval 6 month) then 1 else 2 end) / 24 end
          from rows n where n.product_category is not distinct from r.product_category
            and n.month between r.month - interval 6 month and r.month + interval 6 month) as trend
  from rows r),
effects as (
  select product_category, month(month) as m, avg(revenue - trend) as effect from trends group by all),
centres as (select product_category, avg(effect) as centre from effects group by product_category)
select t.product_category, t.month, t.revenue, t.trend,
       case when (select count(*) from months) >= 24 then effect - centre end as seasonal,
       t.revenue - t.trend - case when (select count(*) from months) >= 24 then effect - centre end as remainder
from trends t
join effects e on e.product_category is not distinct from t.product_category and e.m = month(t.month)
join centres c on c.product_category is not distinct from t.product_category
"""
