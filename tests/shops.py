"""Two small retail test datasets. All customers, articles and data quality issues are synthetic."""

import datetime
import io
import random
import warnings
import zipfile

NAN, INF = float("nan"), float("inf")


def make_article(
    article_id, kind=None, group=None, appearance=None, colour=None, **extra_fields
) -> dict:
    return {
        "article_id": article_id,
        "product_type_name": kind,
        "product_group_name": group,
        "graphical_appearance_name": appearance,
        "colour_group_name": colour,
    } | extra_fields


def make_customer(customer_id, age=None, postal_code=None, **extra_fields) -> dict:
    return {
        "customer_id": customer_id,
        "age": age,
        "postal_code": postal_code,
    } | extra_fields


def make_zip(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


# Small enough to compute expected results by hand. The last three transactions are orphan records.
TINY_DATASET = {
    "stg_articles": [
        make_article(1, "Trousers", "Lower", "Solid", "Black"),
        make_article(2, "Sweater", "Upper", "Stripe", "Blue"),
        make_article(3, "Sweater", "Upper", "Solid", "Red"),
        make_article(3, "Sweater", "Upper", "Solid", "Red"),
        make_article(4, "Hat", None, None, "White"),
    ],
    "stg_customers": [
        make_customer("c1", 24.0, "b"),
        make_customer("c2", 25.0, "e"),
        make_customer("c3", None, "xyz"),
        make_customer("c4", 65.0, "a"),
    ],
    "stg_weather": [("2019-01-01", 71), ("2019-06-01", 0), ("2020-01-01", 3)],
    "stg_transactions": [
        ("2019-01-01", "c1", 1, "10.00", 1),
        ("2019-01-01", "c1", 1, "10.00", 1),
        ("2019-12-31", "c2", 2, "20.00", 2),
        ("2019-03-01", "c1", 3, "5.00", 2),
        ("2019-06-01", "c3", 2, "30.00", 1),
        ("2019-09-01", "c2", 4, "5.00", 1),
        ("2020-01-01", "c1", 1, "99.00", 1),
        ("2019-05-05", "c9", 1, "-1.00", 1),
        ("2019-05-05", "c1", 9, "99.00", 1),
    ],
}


def extend_tiny_dataset(**extra_rows) -> dict[str, list]:
    return {
        name: TINY_DATASET.get(name, []) + extra_rows.get(name, [])
        for name in TINY_DATASET | extra_rows
    }


def make_dirty_dataset(seed: int = 7) -> dict[str, list]:
    """Generate data with nulls, duplicates, ties, edge cases and skew (one customer has a third of sales)."""
    rng = random.Random(seed)
    choice = rng.choice
    labels = [None, "", "Tops", "tops", "Tops ", "NULL", "Åland", "Ａ", "\U0001f9e5"]
    customer_ids = [f"c{n}" for n in range(40)] + ["C1", " c1", "", None]
    article_ids = [3_000_000_000 + n for n in range(30)] + [-5, 0, None]

    def random_customer(ids: list) -> tuple:
        return (
            choice(ids),
            choice([None, 1.0, 1.9, 0.0, -0.0, NAN, 32767.9, 32768.0]),
            choice([None, 1.0, 0.0, -INF, -32769.0]),
            choice([None, "", "MEMBER", "member "]),
            choice([None, "", "Weekly"]),
            choice(
                [
                    None,
                    NAN,
                    INF,
                    -1.0,
                    -0.5,
                    17.9,
                    18.0,
                    34.0,
                    44.0,
                    45.0,
                    64.0,
                    120.9,
                    1e30,
                ]
            ),
            choice(
                [
                    None,
                    "",
                    " ",
                    "nan",
                    "0x",
                    "1__0",
                    "b",
                    " 1F\t",
                    "-1",
                    "0X_e",
                    "1_0",
                    "f" * 64,
                ]
            ),
        )

    def random_article(ids: list) -> dict:
        return make_article(
            choice(ids),
            *(choice(labels) for _ in range(4)),
            product_code=choice([None, *range(20)]),
            prod_name=choice([None, "", "Polo", "Polo "]),
            product_type_no=choice([None, -1, 2, 9, 10, 11]),
            graphical_appearance_no=choice([None, 1, 2]),
            colour_group_code=choice([None, 1, 2, 3]),
            index_name=choice([None, "", "Sport", "Office"]),
            section_name=choice([None, "Core"]),
            detail_desc=choice([None, "", 'Soft, "warm"\r\nwool \\', " näver\r"]),
        )

    def random_transaction() -> tuple:
        regular_date = datetime.date(2019, 1, 1) + datetime.timedelta(
            days=rng.randrange(0, 365, 7)
        )
        edge_case_date = choice(
            [None, "1970-01-01", "2018-12-31", "2019-01-06", "2019-12-30", "2020-01-01"]
        )
        return (
            edge_case_date if rng.random() < 0.1 else regular_date,
            (
                "c0"
                if rng.random() < 1 / 3
                else choice([*customer_ids, "new1", "new2", "stranger"])
            ),
            (
                choice([*article_ids, 77, 78])
                if rng.random() < 0.7
                else choice(article_ids[:4])
            ),
            choice(
                [None, "-1.00", "0.00", "0.01", "99999999.99"]
                + ["5.00", "10.00", "19.99"] * 8
            ),
            choice([None, 9] + [1, 2] * 10),
        )

    def random_timestamp() -> str:
        return choice(
            [
                "2019-01-08 00:00",
                "2019-12-31 23:59:59",
                "2020-01-01",
                "2020-02-01 12:00",
            ]
        )

    def shuffle_with_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[::4], len(rows) + len(rows[::4]))

    dates = [
        datetime.date(2018, 12, 25) + datetime.timedelta(days=n) for n in range(380)
    ]
    return {
        "stg_customers": shuffle_with_duplicates(
            [make_customer("c0", 30.0, "b")]
            + [random_customer(customer_ids) for _ in range(110)]
        ),
        "stg_articles": shuffle_with_duplicates(
            [random_article([*article_ids, 50, 51]) for _ in range(90)]
        ),
        "stg_weather": [
            (choice([None, *dates]), choice([None, 0, 3, 61])) for _ in range(700)
        ],
        "stg_transactions": shuffle_with_duplicates(
            [random_transaction() for _ in range(1200)]
        ),
        "late_transactions": shuffle_with_duplicates(
            [(n, random_timestamp(), *random_transaction()) for n in range(30)]
        ),
        "customer_updates": shuffle_with_duplicates(
            [
                (n, random_timestamp(), *random_customer([*customer_ids[30:], "new1"]))
                for n in range(40)
            ]
        ),
        "article_updates": [
            random_article([*article_ids[25:], 77, 77]) for _ in range(20)
        ],
        "transactions_2020": [
            (
                choice([None, "2019-12-31", "2020-02-29", "2020-12-31", "2021-01-01"]),
                *transaction[1:],
            )
            for transaction in (random_transaction() for _ in range(150))
        ],
    }
