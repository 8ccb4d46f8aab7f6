"""DuckDB reference SQL for customer segments and persons."""

from starmart.plans.sql_text import exact, r2
from starmart.plans.star_sql import DIM_CUSTOMER_SQL, FACT_SALES_SQL


def _score(column: str) -> str:
    return f"cast(1 + (5 * (rank() over (order by {column} asc nulls first) - 1)) // count(*) over () as integer)"


CUSTOMER_SEGMENTS_SQL = f"""
with customers as (
  select customer_key, cast(max(date_key) as bigint) as last_date_key, count(*) as orders_count,
         {r2(f"sum({exact('sale_total_price')})")} as total_purchases
  from star_fact group by customer_key),
scored as (
  select *, {_score('last_date_key')} as recency_score, {_score('orders_count')} as frequency_score,
         {_score('total_purchases')} as monetary_score
  from customers)
select *, concat(recency_score, frequency_score, monetary_score) as segment from scored
"""

UNIFY_CUSTOMERS_SQL = f"""
with records as (
  select customer_key, nullif(lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')), '') as person_email
  from ({DIM_CUSTOMER_SQL})),
named as (
  select *, min(customer_key) over (partition by person_email, case when person_email is null then customer_key end)
            as person_key
  from records),
persons as (
  select person_key, count(distinct customer_key) as person_records, count(*) as person_orders,
         {r2(f"sum({exact('sale_total_price')})")} as person_purchases
  from named join ({FACT_SALES_SQL}) using (customer_key) group by person_key)
select customer_key, person_key, person_email, person_records, person_orders, person_purchases
from named join persons using (person_key)
"""

DISTINCT_CUSTOMERS_SQL = """
with sales as (
  select distinct store_key, customer_key, cast(date_key // 100 as varchar) as month from star_fact),
periods as (select store_key, customer_key, unnest([month, month[1:4], 'all']) as period from sales),
scopes as (select unnest([store_key, 'all']) as store_key, period, customer_key from periods where period is not null)
select store_key, period, cast(count(distinct customer_key) as double) as customers from scopes group by all
"""

CUSTOMER_RETURN_CURVE_SQL = """
with visits as (
  select distinct customer_key, cast(try_strptime(cast(date_key as varchar), '%Y%m%d') as date) as day from star_fact),
waits as (
  select day, lead(day) over (partition by customer_key order by day) as next, max(day) over () as final
  from visits where day is not null),
lengths as (select coalesce(next, final) - day as days, next is not null as ended from waits),
rows as (
  select cast(l.days as integer) as days, (select count(*) from lengths o where o.days >= l.days) as at_risk, count(*) as returned
  from lengths l where ended group by l.days)
select days, at_risk, returned,
       (select product(1 - p.returned / p.at_risk) from rows p where p.days <= r.days) as away_share
from rows r
"""
