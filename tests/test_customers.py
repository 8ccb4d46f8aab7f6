"""Recommendations against a brute-force version, and hand-worked customer, history and quarantine rows."""

import os
import random
from collections import defaultdict

import pytest

from starmart.plans import customers, staging
from starmart.plans.star import assign_keys, product_history
from starmart.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from starmart.sources.store import FolderStore
from starmart.sources.tables import read_table
from tests.edge_fixture import extract_frame


def _best_ten(sales):
    """The ten most bought products that a customer lacks, by comparing each with all."""
    buyers, own = defaultdict(set), defaultdict(set)
    for customer, product in sales:
        buyers[product].add(customer)
        own[customer].add(product)
    order = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    found = set()
    for customer, bought in own.items():
        free = [p for p in order if p not in bought][:10]
        found |= {(customer, i + 1, p, float(len(buyers[p]))) for i, p in enumerate(free)}
    return found


@pytest.mark.parametrize("products", [1, 8, 40])
def test_recommendations_match_brute_force(spark, products):
    pick = random.Random(products)
    sales = [(f"c{int(pick.random() ** 2 * 30)}", f"p{int(pick.random() ** 2 * products)}") for _ in range(300)]
    sales += [("all", f"p{i}") for i in range(products)] + [("new", "p0")] * 3
    frame = spark.createDataFrame(sales, "customer_key string, product_key string")
    got = [tuple(r) for r in customers.recommend_products(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == _best_ten(sales)


def test_recommendations_of_no_sales(spark):
    assert customers.recommend_products(spark.createDataFrame([], "customer_key string, product_key string")).count() == 0


def test_held_out_share_counts_first_purchases_of_known_customers(spark):
    def frame(*pairs):
        return spark.createDataFrame(pairs, "customer_key string, product_key string")

    training = frame(("a", "x"), ("b", "y"))
    # Counted are (a, y) and (b, z); c is unknown and (a, x) was bought before.
    later = frame(("a", "y"), ("a", "y"), ("b", "z"), ("c", "x"), ("a", "x"))
    assert customers.held_out_share(frame(("a", "y"), ("b", "x")), training, later) == 0.5
    assert customers.held_out_share(training, training, training) is None


def test_recommendations_of_published_sales(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    fact = read_table(spark, folder, "star_fact")
    got = customers.recommend_products_query(spark, folder)
    latest = max(r[0] // 100 for r in fact.select("date_key").distinct().collect() if r[0] is not None)
    rows = fact.select("customer_key", "product_key", "date_key").collect()
    assert {tuple(r) for r in got.collect()} == _best_ten([(c, p) for c, p, d in rows if d is None or d // 100 != latest])


def test_segments_of_ties_and_missing_values(spark):
    sales = [("a", None, None), ("b", 20210101, 5.0), ("b", 20210102, None), ("c", 20210102, 5.0), ("d", 20210103, 7.005)]
    fact = spark.createDataFrame(sales, "customer_key string, date_key bigint, sale_total_price double")
    got = {r["customer_key"]: (r["total_purchases"], r["segment"]) for r in customers.customer_segments(fact).collect()}
    assert got == {"a": (None, "111"), "b": (5.0, "242"), "c": (5.0, "212"), "d": (7.01, "414")}


def test_product_history_of_changing_states(spark):
    from datetime import date

    raw = extract_frame(spark).where("id = '1'")
    # Day, id and price: the smaller id decides a day, and a state may come back.
    days = [("1/1/2021", "2", "5"), ("1/1/2021", "1", "4"), ("1/3/2021", "3", "4"), ("1/9/2021", "4", None), ("2/1/2021", "5", "4"), ("x", "6", "9")]
    lines = spark.createDataFrame(days, "sale_date string, id string, product_price string")
    raw = raw.drop("sale_date", "id", "product_price").join(lines)
    history = product_history(assign_keys(staging.stage_sales(raw)))
    got = [tuple(r) for r in history.select("version", "product_price", "valid_from", "valid_to").orderBy("version").collect()]
    assert got == [
        (1, 4.0, date(2021, 1, 1), date(2021, 1, 8)),
        (2, None, date(2021, 1, 9), date(2021, 1, 31)),
        (3, 4.0, date(2021, 2, 1), None),
    ]


def test_quarantine_keeps_every_line_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(staging, "REPEATS", 2)
    raw = extract_frame(spark)
    raw = raw.union(raw.where("id in ('1', '6')")).union(raw.where("id = '1'")).union(raw.where("id = '1'"))
    store = FolderStore(spark, scratch)
    aside = staging.quarantine_sales_lines_job(raw, store)
    assert sorted((r["id"], r["reasons"]) for r in aside.collect()) == [
        ("1", "repeat"), ("1", "repeat"), ("1", "repeat"), ("5", "sale_date"),
        ("6", "sale_quantity,sale_total_price"), ("6", "sale_quantity,sale_total_price,repeat"),
    ]
    assert sorted(r["id"] for r in store.read(staging.STAGING_TABLE).collect()) == ["1", "2", "3", "4"]


def test_persons_worked_out_by_hand(spark):
    # Made-up customers: two spellings of one address, and two people without any.
    lines = [("Ann", " ann@x.com", "1.10"), ("Anne", "ANN@x.com ", "2.20"), ("Anne", "ANN@x.com ", None), ("Bo", None, "5"), ("Cy", " ", "7")]
    rows = [
        tuple({"id": str(i), "customer_first_name": name, "customer_email": email, "sale_total_price": price}.get(c) for c in EXTRACT_COLUMNS)
        for i, (name, email, price) in enumerate(lines)
    ]
    keyed = assign_keys(staging.stage_sales(spark.createDataFrame(rows, EXTRACT_SCHEMA)))
    names = {r["customer_key"]: r["customer_first_name"] for r in keyed.select("customer_key", "customer_first_name").collect()}
    got = {names[r["customer_key"]]: r for r in customers.customer_persons(keyed).collect()}
    counted = ["person_email", "customer_orders", "person_records", "person_orders", "person_purchases"]
    assert {name: tuple(r[c] for c in counted) for name, r in got.items()} == {
        "Ann": ("ann@x.com", 1, 2, 3, 3.3), "Anne": ("ann@x.com", 2, 2, 3, 3.3), "Bo": (None, 1, 1, 1, 5.0), "Cy": (None, 1, 1, 1, 7.0),
    }
    keys = {name: r["customer_key"] for name, r in got.items()}
    assert {name: r["person_key"] for name, r in got.items()} == keys | dict.fromkeys(["Ann", "Anne"], min(keys["Ann"], keys["Anne"]))
