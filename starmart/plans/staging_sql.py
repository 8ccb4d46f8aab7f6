"""DuckDB reference SQL for staging the raw extract."""

from starmart.plans.sql_text import double_text, exact, integer_text, mdy_date
from starmart.schema import DATE_COLUMNS, EXTRACT_COLUMNS, NUMERIC_TYPES

_SQL_TYPES = {"int": "integer", "bigint": "bigint", "double": "double"}


def _staged(column: str) -> str:
    if column in NUMERIC_TYPES:
        t = NUMERIC_TYPES[column]
        expr = double_text(column) if t == "double" else integer_text(column, _SQL_TYPES[t])
        return f"{expr} as {column}"
    if column in DATE_COLUMNS:
        return f"{mdy_date(column)} as {column}"
    return column


STAGE_SALES_SQL = "select " + ",\n       ".join(_staged(c) for c in EXTRACT_COLUMNS) + "\nfrom sales_extract"

CAST_COLUMNS_SQL = (
    "select id, " + ", ".join(_staged(c) for c in NUMERIC_TYPES) + " from sales_extract"
)

PARSE_DATES_SQL = "select id, " + ", ".join(_staged(c) for c in DATE_COLUMNS) + " from sales_extract"

PROJECT_RENAME_SQL = f"""
select id as source_sale_id, sale_customer_id as source_customer_id, sale_seller_id as source_seller_id,
       sale_product_id as source_product_id, sale_date as full_date
from ({STAGE_SALES_SQL})
"""

DERIVE_COLUMNS_SQL = f"""
select id, sale_quantity, sale_total_price,
       case when sale_quantity is not null and sale_quantity <> 0 and sale_total_price is not null then
         cast(sign({exact('sale_total_price')}) * sign(sale_quantity)
              * ((2 * abs(cast(replace(cast({exact('sale_total_price')} as varchar), '.', '') as hugeint))
                  + abs(cast(sale_quantity as hugeint)) * 10000000000000000)
                 // (2 * abs(cast(sale_quantity as hugeint)) * 10000000000000000)) as double) / 100
       end as unit_price
from ({STAGE_SALES_SQL})
"""


def _failures(column: str) -> str:
    blank = f"({column} is null or regexp_full_match({column}, '\\s*'))"
    staged = _staged(column).rsplit(" as ", 1)[0]
    return (
        f"select '{column}' as column_name, "
        f"cast(sum(case when {blank} then 1 else 0 end) as bigint) as missing, "
        f"cast(sum(case when not {blank} and {staged} is null then 1 else 0 end) as bigint) as rejected "
        f"from sales_extract"
    )


STAGING_CAST_FAILURES_SQL = "\nunion all\n".join(
    _failures(c) for c in list(NUMERIC_TYPES) + list(DATE_COLUMNS)
)


# The extract as it reads back from CSV files: empty text becomes NULL.
EXTRACT_FROM_CSV_SQL = "select " + ", ".join(f"nullif({c}, '') as {c}" for c in EXTRACT_COLUMNS) + " from sales_extract"

# The extract with canonical column names: values unchanged.
EXTRACT_SQL = "select " + ", ".join(EXTRACT_COLUMNS) + " from sales_extract"


def _unusable(column: str) -> str:
    return f"case when {_staged(column).rsplit(' as ', 1)[0]} is null then '{column}' end"


QUARANTINED_LINES_SQL = f"""
select * from (
  select {", ".join(EXTRACT_COLUMNS)},
         concat_ws(',', {_unusable("sale_date")}, {_unusable("sale_quantity")}, {_unusable("sale_total_price")},
                   case when row_number() over (partition by {", ".join(EXTRACT_COLUMNS)}) > 1 then 'repeat' end) as reasons
  from sales_extract)
where reasons <> ''
"""
