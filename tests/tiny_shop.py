"""Synthetic shop dataset small enough to calculate expected results by hand.

Covers all five segments, uneven quartiles, tied frequencies, a customer in two states, an order with two categories,
orders two seconds apart across a month boundary, a canceled order that sets the analysis date, an order without lines,
a product missing from the products table and a customer without orders.
"""

_ACCOUNTS = [
    ("c01", "u1", "SP"),
    ("c02", "u1", "SP"),
    ("c03", "u1", "RJ"),
    ("c04", "u2", "MG"),
    ("c05", "u3", "SP"),
    ("c06", "u3", "SP"),
    ("c07", "u4", "RJ"),
    ("c08", "u5", "SP"),
    ("c09", "u6", "RS"),
    ("c10", "u7", "PR"),
    ("c11", "u8", "SP"),
    ("c12", "u9", "BA"),
]

TABLES = {
    "customers": [
        (customer_id, customer_unique_id, "01234", "ulm", state)
        for customer_id, customer_unique_id, state in _ACCOUNTS
    ],
    "orders": [
        ("o01", "c01", "delivered", "2017-11-30 23:59:59"),
        ("o02", "c02", "delivered", "2017-12-01 00:00:01"),
        ("o03", "c03", "delivered", "2018-03-10 12:00:00"),
        ("o04", "c04", "delivered", "2017-11-05 09:00:00"),
        ("o05", "c05", "delivered", "2017-12-02 10:00:00"),
        ("o06", "c06", "delivered", "2018-01-03 10:00:00"),
        ("o07", "c07", "delivered", "2018-03-20 08:00:00"),
        ("o08", "c08", "delivered", "2018-02-01 08:00:00"),
        ("o09", "c09", "delivered", "2018-02-01 20:00:00"),
        ("o10", "c10", "canceled", "2018-03-31 18:00:00"),
        ("o11", "c11", "delivered", "2017-12-15 11:00:00"),
    ],
    "order_items": [
        ("o01", 1, "p1", "s1", None, 100.0, 10.0),
        ("o01", 2, "p2", "s1", None, 50.0, 5.0),
        ("o02", 1, "p1", "s1", None, 20.0, 2.0),
        ("o03", 1, "p3", "s1", None, 30.0, 3.0),
        ("o04", 1, "p2", "s1", None, 40.0, 4.0),
        ("o05", 1, "p1", "s1", None, 60.0, 6.0),
        ("o06", 1, "p4", "s1", None, 70.0, 7.0),
        ("o07", 1, "p2", "s1", None, 10.0, 1.0),
        ("o08", 1, "p1", "s1", None, 80.0, 8.0),
        ("o09", 1, "p9", "s1", None, 90.0, 9.0),
    ],
    "products": [("p1", "cat_a"), ("p2", "cat_b"), ("p3", None), ("p4", "cat_z")],
    "product_category": [("cat_a", "alpha"), ("cat_b", "beta")],
}
