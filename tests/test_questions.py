"""Every business question over the six-row sales extract, with answers worked out by hand."""

import tempfile

import pytest

from starmart.plans import questions
from starmart.plans.jobs import refresh_sales_marts_job
from starmart.sources.store import FolderStore
from starmart.sources.tables import table_path
from tests.edge_fixture import extract_frame

ANSWERS = {
    "top_products": {("P1", "Food", 5, 50.01, 1), ("P2", "Food", 5, 50.01, 1), ("P4", "Toy", 2, 14.0, 3), ("P3", "Toy", 1, 5.0, 4)},
    "revenue_by_category": {("Food", 100.02, 2), ("Toy", 19.0, 2)},
    "product_ratings": {("P1", 4.0, 10), ("P2", 2.0, 50), ("P3", None, None), ("P4", 5.0, 50)},
    "rating_extremes": {("P4", 5.0, 1, 4), ("P3", None, 4, 1)},
    "rating_sales_correlation": {(-0.755929,)},
    "most_reviewed": {("P2", 50, 1), ("P4", 50, 1), ("P1", 10, 3), ("P3", None, 4)},
    "top_customers": {
        ("ann", "ann", "ann", "DE", 50.01, 1), ("bob", "bob", "bob", "DE", 50.01, 1),
        ("cy", "cy", "cy", None, 19.0, 3), ("dee", "dee", "dee", "FR", None, 4),
    },
    "customers_by_country": {("DE", 2), (None, 1), ("FR", 1)},
    "customer_avg_check": {(2, 25.01), (1, 50.01), (2, 9.5), (1, None)},
    "sales_trends": {(2021, 1, 50.01, 2), (2021, 3, 50.01, 2), (2021, None, 100.02, 4), (2022, 1, 5.0, 1), (2022, None, 5.0, 1)},
    "period_comparison": {(2021, 1, 50.01, 0.0, 50.01), (2021, 3, 50.01, 50.01, 0.0), (2022, 1, 5.0, 50.01, -45.01)},
    "monthly_avg_order": {(2021, 1, 2, 25.01), (2021, 3, 2, 50.01), (2022, 1, 1, 5.0)},
    "top_stores": {("T1", "Springfield", "DE", 50.01, 1), ("T2", "Springfield", "DE", 50.01, 1), ("T3", "Springfield", "FR", 19.0, 3)},
    "sales_by_city_country": {("Springfield", "DE", 100.02, 2, 4), ("Springfield", "FR", 19.0, 1, 2)},
    "store_avg_check": {("T1", 2, 25.01), ("T2", 2, 50.01), ("T3", 2, 9.5)},
    "top_suppliers": {("U1", "DE", 100.02, 1), ("U2", "DE", 19.0, 2)},
    "supplier_avg_price": {("U1", 2, 17.5), ("U2", 2, 6.0)},
    "sales_by_supplier_country": {("DE", 119.02, 2)},
}


@pytest.fixture(scope="module")
def star(spark):
    folder = tempfile.mkdtemp(prefix="starmart-questions-")
    store = FolderStore(spark, f"{folder}/store")
    refresh_sales_marts_job(extract_frame(spark), store).collect()
    for role in ("product", "customer", "date", "store", "supplier", "seller"):
        store.read(f"dim_{role}").write.parquet(table_path(folder, f"star_{role}"))
    store.read("fact_sales").write.parquet(table_path(folder, "star_fact"))
    return folder


@pytest.mark.parametrize("question", ANSWERS)
def test_answer(spark, star, question):
    found = getattr(questions, question)(spark, star)
    rows = found.drop(*(c for c in found.columns if c.endswith("_key"))).collect()
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    assert len(got) == len(ANSWERS[question]) and set(got) == ANSWERS[question]
