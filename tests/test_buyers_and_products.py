"""Customer scores, retention, articles, discounts and forecasts, with values worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from starmart.model import DIM_PRODUCT
from starmart.plans import buyers, products
from starmart.plans.privacy import erase_inactive_customers
from starmart.sources.tables import read_star, write_tables

SALES = "customer_id long, store_id long, sale_date date, sale_total_price decimal(12,2)"


def _sales(spark, rows):
    return spark.createDataFrame([(customer, 1, date(2024, month, 3), price and Decimal(price)) for customer, month, price in rows], SALES)


def test_scores_count_strictly_worse_customers(spark):
    rows = [(1, 1, "5.00"), (2, 1, "5.00"), (3, 1, None), (4, 2, "9.00"), (5, 3, "-1.00"), (5, 3, "1.00")]
    found = {row[0]: tuple(row)[2:] for row in buyers.customer_rfm_scores(_sales(spark, rows), rows_per_range=1).collect()}
    assert found == {1: (1, Decimal("5.00"), 1, 1, 3), 2: (1, Decimal("5.00"), 1, 1, 3), 3: (1, Decimal(0), 1, 1, 1),
                     4: (1, Decimal("9.00"), 4, 1, 5), 5: (2, Decimal(0), 5, 5, 1)}


def test_cohorts_round_half_up_and_skip_empty_months(spark):
    rows = [(i, 1, "0.01") for i in range(8)] + [(0, 4, "0.03"), (0, 4, None), (9, 4, "2.00")]
    found = sorted(map(tuple, buyers.customer_cohort_retention(_sales(spark, rows)).collect()))
    assert found == [
        ("2024-01", 0, 8, 8, Decimal(100), Decimal("0.08"), Decimal("0.01")),
        # 0.11 / 8 = 0.01375
        ("2024-01", 3, 8, 1, Decimal("12.50"), Decimal("0.03"), Decimal("0.01")),
        ("2024-04", 0, 1, 1, Decimal(100), Decimal("2.00"), Decimal("2.00")),
    ]


def test_variants_lead_to_one_article(spark):
    names = DIM_PRODUCT.output_columns
    rows = [{"product_id": i, "product_name": name, "product_price": i} for i, name in [(4, "a"), (2, "a"), (3, "a"), (5, None), (6, None), (7, "")]]
    frame = spark.createDataFrame([tuple(str(row[n]) if row.get(n) is not None and n != "product_id" else row.get(n) for n in names) for row in rows],
                                  ", ".join(f"{n} {'long' if n == 'product_id' else 'string'}" for n in names))
    fact = spark.createDataFrame([(2, 20240101), (2, 20240101), (3, 20240101), (4, 20231231)], "product_id long, sale_date_id int")
    assert sorted(map(tuple, products.product_master_map(frame, fact).collect())) == [
        (2, 2, 3, False), (3, 2, 3, True), (4, 2, 3, False), (5, 5, 2, False), (6, 5, 2, True), (7, 7, 1, True)]


def test_discounts_are_rounded_once(spark):
    rows = [(1, "s", 1, "99.995", "100.00"), (2, "t", 2, "11.00", "5.00"), (2, "t", 0, "1.00", "5.00"), (3, "u", 0, "0.00", "5.00"), (3, "u", None, "1.00", "1.00")]
    sales = spark.createDataFrame([(s, e, q, Decimal(paid), Decimal(price)) for s, e, q, paid, price in rows],
                                  "seller_id long, seller_email string, sale_quantity int, sale_total_price decimal(12,3), product_price decimal(10,2)")
    sales = sales.withColumn("sale_total_price", sales["sale_total_price"].cast("decimal(12,2)"))
    found = {row[0]: tuple(map(str, row[2:])) for row in products.seller_discount_report(sales).collect()}
    assert found == {1: ("1", "100.00", "100.00", "0.00", "0", "0.00"), 2: ("2", "10.00", "12.00", "-20.00", "2", "2.00"),
                     3: ("1", "0.00", "0.00", "None", "0", "0.00")}


def test_inactive_customers_are_erased_once(spark, scratch):
    # Made-up people: ann stopped buying, bo has one id that still buys, cy never bought.
    people = [(1, "Ann", "Lee", 40, "ann", "X", "1"), (2, "Bo", "Ray", 50, "bo", "Y", "2"), (3, "Bo", "Ray", 50, "bo", "Y", None),
              (4, "Cy", "Fox", None, "cy", "X", "3")]
    tables = {name: spark.createDataFrame([(1,)], "id long") for name in ("dim_seller", "dim_store", "dim_supplier", "dim_product")}
    tables |= {
        "dim_customer": spark.createDataFrame(people, "customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string"),
        "dim_pet": spark.createDataFrame([(7, "k7", "cat", "Tom", "b", "ann"), (8, "k8", "cat", "Tim", "b", "bo")],
                                         "pet_id long, pet_key string, pet_type string, pet_name string, pet_breed string, customer_email string"),
        "dim_date": spark.createDataFrame([(1, date(2022, 2, 27)), (2, date(2022, 2, 28)), (3, date(2024, 2, 29))], "date_id int, full_date date"),
        "fact_sale": spark.createDataFrame([(1, 1), (2, 1), (3, 2), (9, 3)], "customer_id long, sale_date_id int")}
    write_tables(tables, scratch)
    found = sorted(map(tuple, erase_inactive_customers(spark, scratch).collect()))
    assert found == [(1, "erased", "erased", 40, "erased-1", "X", None), people[1], people[2], (4, "erased", "erased", None, "erased-4", "X", None)]
    pets = sorted(map(tuple, read_star(spark, scratch, ["dim_pet"])["dim_pet"].collect()))
    assert pets[0][3:] == ("erased-7", "b", "erased-1") and len(pets[0][1]) == 64 and pets[1] == (8, "k8", "cat", "Tim", "b", "bo")
    assert sorted(map(tuple, erase_inactive_customers(spark, scratch).collect())) == found
    assert sorted(map(tuple, read_star(spark, scratch, ["dim_pet"])["dim_pet"].collect())) == pets
