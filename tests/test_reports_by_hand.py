"""Reports against figures worked out by hand, and estimates against exact ones, on invented order lines."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lakeward.plans import reports
from lakeward.plans.gold import build_gold
from tests.conftest import record
from tests.test_silver_gold import silver_of

CUSTOMERS = {"C-1": ("Ada Park", "Consumer"), "C-2": ("Ben Ode", "Corporate"), "C-3": ("Cy Lum", "Corporate")}
CATEGORIES = {"P-1": "Furniture", "P-2": "Technology", "P-3": "Furniture"}
LINES = [
    # order, date, ship mode, customer, product, sales, profit
    ("O-1", "2022-01-05", "Standard Class", "C-1", "P-1", "100", "25"),
    ("O-1", "2022-01-05", "Standard Class", "C-1", "P-2", "300", "-40"),
    ("O-2", "2022-03-10", "First Class", "C-2", "P-1", "50", "10"),
    ("O-3", "2023-01-20", "First Class", "C-1", "P-2", "150", "60"),
    ("O-4", "2023-01-21", "Standard Class", "C-3", "P-3", "400", "80"),
]
WORKED = {
    # customers, sales, profit, share of the 1000 sold
    reports.segment_contribution: [("Consumer", 1, 550, 45, 55), ("Corporate", 2, 450, 90, 45)],
    # orders, sales, sales an order
    reports.order_value_by_segment: [("Consumer", 2, 550, 275), ("Corporate", 2, 450, 225)],
    reports.monthly_trend: [(2022, 1, "January", 400, -15), (2022, 3, "March", 50, 10), (2023, 1, "January", 550, 140)],
    reports.monthly_sales: [(2022, 1, "January", 400), (2022, 3, "March", 50), (2023, 1, "January", 550)],
    # sales, lines
    reports.ship_mode_by_year: [
        (2022, "Standard Class", 400, 2), (2022, "First Class", 50, 1),
        (2023, "Standard Class", 400, 1), (2023, "First Class", 150, 1),
    ],
    # sales, profit
    reports.category_by_year: [
        (2022, "Technology", 300, -40), (2022, "Furniture", 150, 35),
        (2023, "Furniture", 400, 80), (2023, "Technology", 150, 60),
    ],
    reports.sales_by_category: [("Furniture", 550, 115), ("Technology", 450, 20)],
    reports.top_customers_by_profit: [("Cy Lum", "Corporate", 80), ("Ada Park", "Consumer", 45), ("Ben Ode", "Corporate", 10)],
}


@pytest.fixture(scope="module")
def gold(spark):
    lines = [
        record(row_id=str(i), order_id=order, order_date=date, ship_date=date, ship_mode=mode, customer_id=customer,
               customer_name=CUSTOMERS[customer][0], segment=CUSTOMERS[customer][1], product_id=product,
               category=CATEGORIES[product], sales=sales, profit=profit)
        for i, (order, date, mode, customer, product, sales, profit) in enumerate(LINES)
    ]
    return build_gold(silver_of(spark, lines).cache())


@pytest.mark.parametrize("report", WORKED, ids=lambda report: report.__name__)
def test_report_equals_figures_worked_by_hand(gold, report):
    assert [tuple(r) for r in report(gold).collect()] == WORKED[report]


def test_top_customers_stop_at_the_number_asked_for(gold):
    assert [r["customer_name"] for r in reports.top_customers_by_profit(gold, 1).collect()] == ["Cy Lum"]


@pytest.fixture(scope="module")
def many(spark):
    """Lines of many customers and products: (month, customer, product, sales), and their star schema."""
    rng = random.Random(3)
    lines = [(rng.randint(1, 3), rng.randrange(1500), int(rng.paretovariate(0.6)) % 700, rng.randint(1, 90_000)) for _ in range(6000)]
    records = [
        record(row_id=str(i), order_id=f"O-{i}", order_date=f"2023-0{month}-02", ship_date=f"2023-0{month}-04",
               customer_id=f"C-{customer}", product_id=f"P-{product}", sales=f"{cents / 100:.2f}", profit="0")
        for i, (month, customer, product, cents) in enumerate(lines)
    ]
    return lines, build_gold(silver_of(spark, records).cache())


def test_estimated_customers_are_near_the_exact_count(many):
    lines, gold = many
    exact = defaultdict(set)
    for month, customer, *_ in lines:
        exact[month].add(customer)
    rows = reports.approx_monthly_distinct_customers(gold).collect()
    assert {r["month"]: r["lines"] for r in rows} == Counter(month for month, *_ in lines)
    # Three standard errors of one per cent.
    assert all(abs(r["approx_customers"] - len(exact[r["month"]])) <= 0.03 * len(exact[r["month"]]) for r in rows)


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_estimated_quantiles_keep_their_rank_error(many, accuracy):
    lines, gold = many
    sales = sorted(Decimal(cents) / 100 for *_, cents in lines)
    (row,) = reports.approx_line_sales_quantiles(gold, accuracy).collect()
    assert row["lines"] == len(lines)
    for share, column in ((0.5, "p50_sales"), (0.9, "p90_sales"), (0.99, "p99_sales")):
        found = Decimal(str(row[column]))
        slack = len(lines) / accuracy + 1
        assert bisect_left(sales, found) - slack <= share * len(lines) <= bisect_right(sales, found) + slack


def test_frequent_products_are_listed_with_their_lines(many):
    lines, gold = many
    counts = Counter(f"P-{product}" for _, _, product, _ in lines)
    got = {r["product_id"]: r["est_lines"] for r in reports.approx_top_products_by_lines(gold).collect()}
    assert 10 < len(got) < len(counts) and got == {p: n for p, n in counts.items() if n >= 0.0015 * len(lines)}
