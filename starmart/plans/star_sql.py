"""DuckDB reference SQL for keys, dimensions and the fact."""

from starmart.plans.sql_text import date_key, integer_text, mdy_date
from starmart.plans.staging_sql import STAGE_SALES_SQL
from starmart.plans.star import (
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_SELLER_COLUMNS,
    DIM_STORE_COLUMNS,
    DIM_SUPPLIER_COLUMNS,
)
from starmart.schema import CUSTOMER_NATURAL_KEY, NATURAL_KEYS


def _hash(columns) -> str:
    return "sha256(concat_ws('||', " + ", ".join(f"cast({c} as varchar)" for c in columns) + "))"


KEYED_SQL = (
    "select *, "
    + ", ".join(f"{_hash(parts)} as {key}" for key, parts in NATURAL_KEYS.items())
    + f", {date_key('sale_date')} as date_key, {integer_text('id', 'bigint')} as sale_id"
    + f"\nfrom ({STAGE_SALES_SQL})"
)

ASSIGN_KEYS_SQL = f"""
select id, customer_key, seller_key, product_key, store_key, supplier_key, date_key from ({KEYED_SQL})
"""

SURROGATE_KEY_SQL = (
    "select distinct "
    + ", ".join(CUSTOMER_NATURAL_KEY)
    + f", {_hash(CUSTOMER_NATURAL_KEY)} as customer_key from ({STAGE_SALES_SQL})"
)


def _dimension(key: str, columns: dict[str, str]) -> str:
    outs = ", ".join(f"{src} as {out}" for out, src in columns.items())
    order = ", ".join(["sale_id asc nulls first"] + [f"{out} asc nulls first" for out in columns])
    names = ", ".join(columns)
    return f"""
select {key}, {names} from (
  select *, row_number() over (partition by {key} order by {order}) as rn
  from (select {key}, sale_id, {outs} from ({KEYED_SQL})))
where rn = 1
"""


DIM_CUSTOMER_SQL = _dimension("customer_key", DIM_CUSTOMER_COLUMNS)
DIM_SELLER_SQL = _dimension("seller_key", DIM_SELLER_COLUMNS)
DIM_SUPPLIER_SQL = _dimension("supplier_key", DIM_SUPPLIER_COLUMNS)
DIM_PRODUCT_SQL = _dimension("product_key", DIM_PRODUCT_COLUMNS)
DIM_STORE_SQL = _dimension("store_key", DIM_STORE_COLUMNS)

DIM_DATE_SQL = f"""
select {date_key('full_date')} as date_key, full_date,
       cast(year(full_date) as integer) as year, cast(quarter(full_date) as integer) as quarter,
       cast(month(full_date) as integer) as month, cast(day(full_date) as integer) as day
from (select distinct sale_date as full_date from ({STAGE_SALES_SQL}))
"""

DATE_PARTS_SQL = f"""
select full_date, cast(year(full_date) as integer) as year, cast(quarter(full_date) as integer) as quarter,
       cast(month(full_date) as integer) as month, cast(day(full_date) as integer) as day
from (select distinct sale_date as full_date from ({STAGE_SALES_SQL}) where sale_date is not null)
"""

DATE_KEY_SQL = f"""
select sale_date_text, {mdy_date('sale_date_text')} as sale_date, {date_key(mdy_date('sale_date_text'))} as date_key
from (select distinct sale_date as sale_date_text from sales_extract)
"""

FACT_SALES_SQL = f"""
select sale_id as source_sale_id, customer_key, seller_key, product_key, store_key, supplier_key, date_key,
       sale_quantity, sale_total_price
from ({KEYED_SQL})
"""

DEDUP_BY_KEY_SQL = f"""
select customer_email, id, customer_first_name, customer_last_name, customer_age, customer_country from (
  select *, row_number() over (
      partition by customer_email
      order by {integer_text('id', 'bigint')} asc nulls first, id asc nulls first,
               customer_first_name asc nulls first, customer_last_name asc nulls first,
               customer_age asc nulls first, customer_country asc nulls first) as rn
  from (select id, customer_email, customer_first_name, customer_last_name, customer_age, customer_country
        from ({STAGE_SALES_SQL})))
where rn = 1
"""

PRODUCT_ATTRIBUTE_DRIFT_SQL = f"""
select product_key, cast(count(*) as bigint) as sale_lines,
       cast(count(distinct product_price) as bigint) as distinct_prices,
       min(product_price) as min_price, max(product_price) as max_price,
       cast(count(distinct product_rating) as bigint) as distinct_ratings,
       min(product_rating) as min_rating, max(product_rating) as max_rating,
       cast(count(distinct product_reviews) as bigint) as distinct_review_counts
from ({KEYED_SQL}) group by product_key
"""

PRODUCT_HISTORY_SQL = f"""
with days as (
  select product_key, sale_date, product_price, product_rating, product_reviews,
         row(product_price, product_rating, product_reviews) as state
  from ({KEYED_SQL}) where sale_date is not null
  qualify row_number() over (
    partition by product_key, sale_date
    order by sale_id nulls first, product_price nulls first, product_rating nulls first, product_reviews nulls first) = 1),
changes as (
  select * from days
  qualify lag(sale_date) over (partition by product_key order by sale_date) is null
       or state is distinct from lag(state) over (partition by product_key order by sale_date))
select product_key, cast(row_number() over (partition by product_key order by sale_date) as integer) as version,
       product_price, product_rating, product_reviews, sale_date as valid_from,
       lead(sale_date) over (partition by product_key order by sale_date) - 1 as valid_to
from changes
"""
