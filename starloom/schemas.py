"""Explicit schemas for the four feeds and five star schema tables. Schemas are never inferred."""

from dataclasses import dataclass, field

DEFAULT_YEAR = 2019


@dataclass(frozen=True)
class Table:
    """A table definition: ordered column types and the constraints on its published rows."""

    name: str
    types: dict[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    checks: dict[str, str] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


STG_TRANSACTIONS = Table(
    "stg_transactions",
    {
        "t_dat": "date",
        "customer_id": "string",
        "article_id": "bigint",
        "price": "decimal(10,2)",
        "sales_channel_id": "smallint",
    },
)

# Flags and ages are staged as doubles because the export writes them as floats, e.g. 1.0.
STG_CUSTOMERS = Table(
    "stg_customers",
    {
        "customer_id": "string",
        "fn": "double",
        "active": "double",
        "club_member_status": "string",
        "fashion_news_frequency": "string",
        "age": "double",
        "postal_code": "string",
    },
)

STG_ARTICLES = Table(
    "stg_articles",
    {
        "article_id": "bigint",
        "product_code": "int",
        "prod_name": "string",
        "product_type_no": "int",
        "product_type_name": "string",
        "product_group_name": "string",
        "graphical_appearance_no": "int",
        "graphical_appearance_name": "string",
        "colour_group_code": "int",
        "colour_group_name": "string",
        "perceived_colour_value_id": "int",
        "perceived_colour_value_name": "string",
        "perceived_colour_master_id": "int",
        "perceived_colour_master_name": "string",
        "department_no": "int",
        "department_name": "string",
        "index_code": "string",
        "index_name": "string",
        "index_group_no": "int",
        "index_group_name": "string",
        "section_no": "int",
        "section_name": "string",
        "garment_group_no": "int",
        "garment_group_name": "string",
        "detail_desc": "string",
    },
)

STG_WEATHER = Table("stg_weather", {"day": "date", "weather_code": "int"})

LATE_TRANSACTIONS = Table(
    "late_transactions",
    {"line_id": "bigint", "sent_at": "timestamp_ntz"} | STG_TRANSACTIONS.types,
)
CUSTOMER_UPDATES = Table(
    "customer_updates",
    {"update_id": "bigint", "sent_at": "timestamp_ntz"} | STG_CUSTOMERS.types,
)
ARTICLE_UPDATES = Table("article_updates", STG_ARTICLES.types)


def transactions_table_for_year(year: int) -> Table:
    """Return the table definition for a yearly transactions export added to a warehouse."""
    return Table(f"transactions_{year}", STG_TRANSACTIONS.types)


FEEDS = {
    "transactions": STG_TRANSACTIONS,
    "customers": STG_CUSTOMERS,
    "articles": STG_ARTICLES,
    "weather": STG_WEATHER,
}

# Accepted file names for each feed, in order of preference.
FEED_FILE_NAMES = {
    "transactions": ("transactions.csv",),
    "customers": ("customers.csv",),
    "articles": ("articles.csv",),
    "weather": ("open-meteo-2019.csv", "open-meteo.csv"),
}

# The ten sales regions by id. The region id is the postal code's value modulo 10.
REGIONS = {
    0: "Gotland",
    1: "Stockholm",
    2: "Södermanland / Östergötland",
    3: "Jönköping",
    4: "Skåne",
    5: "Kronoberg / Kalmar",
    6: "Värmland / Dalarna",
    7: "Gävleborg / Västernorrland",
    8: "Västerbotten / Norrbotten",
    9: "Blekinge",
}

DIM_REGION = Table(
    "dim_region",
    {"region_id": "smallint", "region_name": "string"},
    key="region_id",
    required=("region_name",),
    checks={"region_id_range": "region_id BETWEEN 0 AND 9"},
)

DIM_DATE = Table(
    "dim_date",
    {
        "date": "date",
        "weekday": "smallint",
        "week_of_year": "smallint",
        "month": "smallint",
        "season": "string",
        "weather_code": "int",
    },
    key="date",
    required=("weekday", "week_of_year", "month", "season"),
    checks={
        "weekday_range": "weekday BETWEEN 1 AND 7",
        "week_range": "week_of_year BETWEEN 1 AND 53",
        "month_range": "month BETWEEN 1 AND 12",
        "season_known": "season IN ('Winter', 'Spring', 'Summer', 'Autumn')",
    },
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "string",
        "fn": "smallint",
        "active": "smallint",
        "club_member_status": "string",
        "fashion_news_frequency": "string",
        "age": "smallint",
        "age_range": "string",
        "postal_code": "string",
        "region_id": "smallint",
    },
    key="customer_id",
    required=("age_range",),
    checks={"age_plausible": "age BETWEEN 0 AND 120"},
    references={"region_id": "dim_region"},
)

DIM_ARTICLE = Table(
    "dim_article",
    {
        "article_id": "bigint",
        "product_code": "int",
        "prod_name": "string",
        "product_type_no": "int",
        "product_type_name": "string",
        "product_group_name": "string",
        "graphical_appearance_no": "int",
        "graphical_appearance_name": "string",
        "colour_group_code": "int",
        "colour_group_name": "string",
        "detail_desc": "string",
    },
    key="article_id",
)

FACT_SALES = Table(
    "fact_sales",
    {
        "fact_id": "bigint",
        "date": "date",
        "customer_id": "string",
        "article_id": "bigint",
        "sales_channel_id": "smallint",
        "price": "decimal(10,2)",
        "quantity": "int",
    },
    key="fact_id",
    required=(
        "date",
        "customer_id",
        "article_id",
        "sales_channel_id",
        "price",
        "quantity",
    ),
    checks={"price_not_negative": "price >= 0", "quantity_positive": "quantity > 0"},
    references={
        "date": "dim_date",
        "customer_id": "dim_customer",
        "article_id": "dim_article",
    },
    defaults={"quantity": 1},
)

STAR_TABLES = (DIM_REGION, DIM_DATE, DIM_CUSTOMER, DIM_ARTICLE, FACT_SALES)
