"""A small marketplace dataset in which nearly every row is an edge case.

All data, including the malformed review text, is synthetic.
"""


def _make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


_ORDERS = _make_rows(
    "order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date"
    " order_estimated_delivery_date",
    ("o1", "c1", "delivered", "2018-01-05 12:00", "2018-01-12 12:00", "2018-01-10"),
    ("o2", "c2", "canceled", "2018-01-05 23:59:59.999999", "2018-03-01", "2018-01-10"),
    (
        "o3",
        "c3",
        "delivered",
        "2018-01-05 12:00",
        "2018-01-12 11:59:59.999999",
        "2018-01-10",
    ),
    ("free", "c1", "delivered", "2018-01-05 00:00", None, None),
    ("refund", "c4", "delivered", "2018-01-06 08:00", "2018-01-05 09:00", "2018-01-03"),
    ("no-items", "c1", "created", "2018-01-06 09:00", None, "2018-01-20"),
    ("ç-ação", "stranger", "delivered", "2017-12-31 10:00", "2018-02-02 10:00", None),
    ("😀", "c2", "Delivered", "2018-01-01 00:00", "2018-02-02 10:00", "2018-01-02"),
    ("dst", "c3", "delivered", "2017-10-15 00:30", "2017-10-20 00:45", "2017-10-18"),
    ("early", "c1", "shipped", "2015-02-28 10:00", None, None),
    ("last", "c4", "delivered", "2018-08-31 23:59:59", "2018-09-01", "2018-09-30"),
    ("after", "c4", "delivered", "2018-09-01 00:00", "2018-09-02", "2018-09-30"),
)

_ITEMS = _make_rows(
    "order_id order_item_id product_id seller_id price freight_value",
    ("o1", 1, "p1", "s2", 100, 10.05),
    ("o1", 1, "p1", "s2", 100, 10.05),
    ("o1", 2, "p2", "s3", 50.05, 20.01),
    ("o2", 1, "p3", "s1", 80, 10),
    ("o3", 1, "gone", "nobody", 0.1, 0.05),
    ("free", 1, "p4", "s1", 0, 0),
    ("free", 2, "p5", "s1", 0, 0),
    ("free", 3, "p6", "vendedor-é", 0, 0.15),
    ("refund", 1, "p1", "s1", 30, 1),
    ("refund", 2, "p7", "s1", -40, -1.25),
    ("ç-ação", 1, "p2", "vendedor-é", 10000, 99.99),
    ("😀", 1, "p8", "😀", 2000, 5),
    ("dst", 1, "p2", "s3", 30000.01, 7),
    ("early", 1, "p1", "s3", 1, 1),
    ("last", 1, "p2", "s2", 6000, 3),
    ("after", 1, "p1", "s2", 0.01, 3),
    ("orphan", 1, "p1", "s1", 5, 5),
    ("orphan", 1, "p1", "s1", 5, 5),
)

_PRODUCTS = _make_rows(
    "product_id product_category_name product_weight_g product_length_cm product_height_cm"
    " product_width_cm",
    ("p1", "mesas", 5000, 10, 10, 10),
    ("p2", "mesas", 5000.5, None, 25, -2),
    ("p3", None, None, None, None, None),
    ("p4", "", 0, 0, 3, 4),
    ("p5", " \t", -1, 7, None, 4),
    ("p6", "sem_nome", 300, 2.5, 2, 2),
    ("p7", "Mesas", 9000, 40, 40, None),
    ("p8", "Unknown", 20, 1, 1, 1),
    ("unsold", "mesas", None, 30, 1, 5),
)

_MESSAGES = (
    None,
    "",
    " ",
    "NA",
    "null",
    "bom",
    "Não,\nBOM! não não ruim",
    'veio "quebrado",\r\nentrega\truim \\ \\" fim\\',
    "só\rretorno 😡😡😡😡",
    "o\N{COMBINING ACUTE ACCENT}timo ótimo\N{NO-BREAK SPACE}entrega_1 2º x²",
    "....",
    "#entrega boa entrega",
    "  entrega ruim, produto ruim  ",
    "produto bom, entrega boa " * 900 + "mas no fim ruim",
    '"',
    "produto ótimo não\n",
)

_REVIEWS = [
    {
        "review_id": f"r{i % 11}",
        "order_id": ("o1", "o3", "free", "ç-ação", "orphan", "dst", "refund")[i % 7],
        "review_score": 1 + i % 5,
        "review_comment_title": (None, "", "Unknown", "a, b")[i % 4],
        "review_comment_message": _MESSAGES[i % len(_MESSAGES)],
        "review_creation_date": f"2018-0{1 + i % 3}-20 23:30",
    }
    for i in range(64)
]

_FEED = _make_rows(
    "campaign_id channel date_id daily_budget spend clicks reported_at",
    (1, "A", 20171230, 10.01, 600, 100, "2017-12-31 23:59"),
    (1, "A", 20171231, None, 1000, 251, "2018-01-02 00:00"),
    (1, "A", 20180105, 20.05, 0.01, 2, "2018-01-06"),
    (1, "A", 20180105, 20.05, 0.01, 2, "2018-01-06"),
    (1, "A", 20180106, None, -7.77, -3, "2018-02-06"),
    (1, "B", 20180105, None, 20, 1, "2018-01-06"),
    (2, "B", 20180106, -5, 2, None, "2018-01-07"),
    (2, "B", 20180301, None, None, None, "2018-03-02"),
    (2, "B", 20180831, None, 3000, 7, "2018-09-01"),
    (3, "Direct/Organic", 20180105, 1, 4, 0, "2018-01-06"),
    (4, "Organic_SEO", 20180105, None, 1, 1, "2018-01-06"),
    (5, "Referral", 20180105, None, 5, 0, "2018-01-06"),
    (5, "Referral", 20180105, None, -5, 0, "2018-01-09"),
    (6, "Social_Ads", 20160229, 3, 9, 19, "2016-03-01"),
    (6, "Social_Ads", 20171013, 3, 9, 2, "2017-10-15 00:30"),
    (7, "a", 20150220, None, None, None, "2015-02-21"),
    (7, "a", 20180101, 3, 12.34, 1, "2018-01-02"),
)

_LEDGER = _make_rows(
    "entry_id order_id order_item_id date_id marketing_channel price acquisition_cost",
    (1, "o1", 1, 20180105, "B", 100, 10),
    (1, "o1", 1, 20180105, "B", 100, 10),
    (2, "o1", 1, 20180105, "A", 100, 5.01),
    (3, "o1", 2, 20180104, None, 50.05, None),
    (4, "o2", 1, 20180105, "A", 80, 0),
    (5, "o3", 1, 20180105, "Direct/Organic", 0.1, 0),
    (6, "free", 1, 20180105, "A", 0, 0),
    (7, "refund", 1, 20180106, "A", 30, -5),
    (8, "ç-ação", 1, 20171229, "A", 10000, 1500),
    (8, "ç-ação", 1, 20171229, "A", 10000, 1500),
    (9, "😀", 1, 20180101, "a", 2000, 12.34),
    (10, "no-items", 1, 20180106, "B", 1, 0),
    (11, "orphan", 1, 20180106, "B", 5, 0),
    (12, "last", 1, 20180831, None, 6000, None),
    (13, "late-1", 1, 20180205, "B", 9, 1),
    (14, "late-2", 1, 20180206, "B", 9, None),
    (15, "cancelled-out", 1, 20180105, "Referral", 9, 0),
    (16, "dst", 1, 20171015, "Unknown", 9, 0),
)

EDGE_CASE_TABLES = {
    "raw_orders": _ORDERS,
    "raw_order_items": _ITEMS,
    "raw_customers": _make_rows(
        "customer_id customer_unique_id customer_zip_code_prefix customer_state customer_city",
        ("c1", "u1", "00123", "SP", "vila nova"),
        ("c2", "u1", None, "sp", "vila nova "),
        ("c3", "u2", "", None, None),
        ("c4", "u3", "99999", "Unknown", 'a "long", two-line\ntown'),
    ),
    "raw_sellers": _make_rows(
        "seller_id seller_state",
        ("s1", "SP"),
        ("s2", "rj"),
        ("s3", None),
        ("vendedor-é", "RJ"),
        ("😀", "MG"),
        ("z" * 700, "MG"),
    ),
    "raw_products": _PRODUCTS,
    "raw_category_translation": _make_rows(
        "product_category_name product_category_name_english",
        ("mesas", "Office_FURNITURE"),
        ("sem_nome", None),
        ("unused", "unused"),
    ),
    "raw_payments": _make_rows(
        "order_id payment_sequential payment_type payment_value",
        ("o1", 1, "voucher", 100),
        ("o1", 1, "voucher", 100),
        ("o1", 2, None, 80.12),
        ("o2", 1, "Voucher", 90.02),
        ("o3", 1, "credit_card", 0.13),
        ("no-items", 1, "", 3),
        ("nowhere", 1, "voucher", 0),
    ),
    "raw_reviews": _REVIEWS + _REVIEWS[4:9] + _REVIEWS[6:7],
    "media_feed": _FEED,
    "order_ledger": _LEDGER,
    "channel_params": _make_rows(
        "channel cpm cpc base_ctr saturation_cap adstock_decay is_organic",
        ("A", 12.5, 0.07, 0.0091, 80000, 0.5, False),
        ("B", 0.03, 0, 0.0213, 0, 1.0, False),
        ("Social_Ads", 0, 1.5, 0.011, -1, 0.0, False),
        ("Organic_SEO", 3, 3, 0.0517, 800000, 0.98, True),
    ),
    "review_lexicon": _make_rows(
        "term valence is_negator is_stop_word theme",
        ("bom", 1.8, False, False, "mild_praise"),
        ("boa", 1.8, False, False, None),
        ("ótimo", 2.7, False, False, "praise"),
        ("ruim", -2.4, False, False, None),
        ("não", -0.3, True, True, "not_received"),
        ("entrega", None, False, False, "delivery"),
        ("produto", None, False, False, "product"),
    ),
}
