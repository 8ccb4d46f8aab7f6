"""A six-row sales extract covering a conflicting price, an invalid date, a bad
number, a half-cent mean, rank ties, a skipped month and NULL groups.

All names and values are made up for the tests."""

from __future__ import annotations

from starmart.schema import EXTRACT_COLUMNS

# id, customer, country, product, category, price, rating, reviews, store,
# store country, supplier, date, quantity, total
ROWS = [
    ("1", "ann", "DE", "P1", "Food", "10", "4.0", "10", "T1", "DE", "U1", "1/5/2021", "2", "20.00"),
    ("2", "ann", "DE", "P1", "Food", "10", "4.0", "10", "T1", "DE", "U1", "1/20/2021", "3", "30.01"),
    ("3", "bob", "DE", "P2", "Food", "40", "2.0", "50", "T2", "DE", "U1", "3/1/2021", "5", "50.01"),
    ("4", "cy", None, "P3", "Toy", "5", None, None, "T3", "FR", "U2", "1/1/2022", "1", "5.00"),
    ("5", "cy", None, "P4", "Toy", "7", "5.0", "50", "T3", "FR", "U2", "2/30/2021", "2", "14.00"),
    ("6", "dee", "FR", "P1", "Food", "99", "4.0", "10", "T2", "DE", "U1", "3/2/2021", "x", None),
]


def extract_rows() -> list[tuple]:
    out = []
    for (i, cust, country, prod, cat, price, rating, reviews, store, store_country, supp, day, qty, total) in ROWS:
        row = dict.fromkeys(EXTRACT_COLUMNS)
        row.update(
            id=i,
            customer_email=cust,
            customer_first_name=cust,
            customer_last_name=cust,
            customer_country=country,
            seller_email="s1",
            seller_first_name="s1",
            product_name=prod,
            product_category=cat,
            product_price=price,
            product_rating=rating,
            product_reviews=reviews,
            store_name=store,
            store_email=store,
            store_phone=store,
            store_city="Springfield",
            store_country=store_country,
            supplier_name=supp,
            supplier_email=supp,
            supplier_phone=supp,
            supplier_country="DE",
            sale_date=day,
            sale_quantity=qty,
            sale_total_price=total,
        )
        out.append(tuple(row[c] for c in EXTRACT_COLUMNS))
    return out


def extract_frame(spark):
    from starmart.schema import EXTRACT_SCHEMA

    return spark.createDataFrame(extract_rows(), EXTRACT_SCHEMA)
