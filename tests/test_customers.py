"""Customer history and merged customers, on made-up people with values worked out by hand."""

from __future__ import annotations

from datetime import datetime

from starmart.plans.customers import customer_history, merge_split_customers
from starmart.sources.tables import read_star, write_tables

CUSTOMER = "customer_id long, first_name string, last_name string, age int, email string, country string, postal_code string"
STAGED = ("stage_id long, source_file string, customer_email string, customer_first_name string, customer_last_name string, "
          "customer_age int, customer_country string, customer_postal_code string")
DAYS = {name: datetime(2024, 1, day) for name, day in {"b.csv": 1, "a.csv": 2, "c.csv": 3, "d.csv": 3}.items()}


def test_history_follows_the_last_statement_of_each_file(spark):
    customers = spark.createDataFrame([
        (2, "Ann", "Old", 40, "ann", "X", None), (1, "Ann", "Lee", 40, "ann", "X", None), (1, "Ann", "Lee", None, "ann", "X", None),
        (3, "Bo", "Ray", 50, "bo", "Y", "1")], CUSTOMER)
    staged = spark.createDataFrame([
        (1, "a.csv", "ann", "Ann", "Lee", None, "X", None),    # an earlier row of the file doesn't count
        (2, "a.csv", "ann", "Ann", "Kim", None, "X", None),
        (3, "b.csv", "ann", "Ann", "Lee", None, "X", None),    # as the warehouse has it: no new version
        (4, "c.csv", "ann", "Ann", "Lee", None, "X", None),    # back to old values: a new version
        (5, "d.csv", "ann", "Ann", "Lee", 41, "X", None),      # received with c.csv, so the name decides
        (6, "lost.csv", "ann", "No", "One", 1, "Z", None),     # a file that nobody listed
        (7, "c.csv", "cy", None, None, None, None, None), (8, "d.csv", None, "No", "One", 1, "Z", None)], STAGED)
    files = spark.createDataFrame(list(DAYS.items()), "file_name string, received_at timestamp")
    found = sorted(map(tuple, customer_history(customers, staged, files).collect()), key=lambda row: row[:2])
    assert found == [
        ("ann", 1, "Ann", "Lee", None, "X", None, None, DAYS["a.csv"], False),
        ("ann", 2, "Ann", "Kim", None, "X", None, DAYS["a.csv"], DAYS["c.csv"], False),
        ("ann", 3, "Ann", "Lee", None, "X", None, DAYS["c.csv"], DAYS["d.csv"], False),
        ("ann", 4, "Ann", "Lee", 41, "X", None, DAYS["d.csv"], None, True),
        ("bo", 1, "Bo", "Ray", 50, "Y", "1", None, None, True),
        ("cy", 1, None, None, None, None, None, DAYS["c.csv"], None, True),
    ]


def test_customers_with_one_normal_email_become_one(spark, scratch):
    emails = {1: " Ann@x", 2: "ann@x", 3: "ANN@x\t", 4: "Bo@x", 5: "BO@x", 6: " ", 7: "\t", 8: "cy@x", 9: "ÉVA@x"}
    write_tables({
        "dim_customer": spark.createDataFrame([(i, f"n{i}", "l", i, email, "X", None) for i, email in emails.items()], CUSTOMER),
        "dim_pet": spark.createDataFrame([(i, f"k{i}", "cat", "Tom", "b", email) for i, email in emails.items()],
                                         "pet_id long, pet_key string, pet_type string, pet_name string, pet_breed string, customer_email string"),
        "fact_sale": spark.createDataFrame([(10 + i, customer) for i, customer in enumerate([1, 1, 2, 3, 5, 6, 9, 77, None])],
                                           "sale_id long, customer_id long"),
    }, scratch)
    found = {row["customer_id"]: tuple(row)[1:] for row in merge_split_customers(spark, scratch).collect()}
    survivor, sold = {1: 2, 3: 2, 5: 4}, {1: 2, 2: 1, 3: 1, 5: 1, 6: 1, 9: 1}
    assert found == {i: (email, survivor.get(i, i), sold.get(i, 0)) for i, email in emails.items()}
    merged = read_star(spark, scratch, ["dim_customer", "dim_pet", "fact_sale"])
    assert {row["customer_id"]: (row["email"], row["first_name"]) for row in merged["dim_customer"].collect()} == {
        2: ("ann@x", "n2"), 4: ("bo@x", "n4"), 6: (" ", "n6"), 7: ("\t", "n7"), 8: ("cy@x", "n8"), 9: ("éva@x", "n9")}
    assert [row["customer_email"] for row in merged["dim_pet"].orderBy("pet_id").collect()] == [
        "ann@x", "ann@x", "ann@x", "bo@x", "bo@x", " ", "\t", "cy@x", "éva@x"]
    assert [row["customer_id"] for row in merged["fact_sale"].orderBy("sale_id").collect()] == [2, 2, 2, 2, 4, 6, 9, 77, None]
    assert all(row["customer_id"] == row["surviving_id"] for row in merge_split_customers(spark, scratch).collect())
