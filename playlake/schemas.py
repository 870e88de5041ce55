"""Declared schemas of the raw, reference and landing tables.

Raw tables are always read with these schemas instead of inferring them:
inference over JSON would turn id-keyed objects into one column per id, and
a declared schema lets Spark prune nested fields at the scan.
"""

from pyspark.sql import types as T

STORE_DATA = T.StructType(
    [
        T.StructField("store_appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("is_free", T.BooleanType()),
        T.StructField("required_age", T.StringType()),
        T.StructField("dlc", T.ArrayType(T.LongType())),
        T.StructField("website", T.StringType()),
        T.StructField("about_the_game", T.StringType()),
        T.StructField("short_description", T.StringType()),
        T.StructField("detailed_description", T.StringType()),
        T.StructField("developers", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("description", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "genres",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("description", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "metacritic",
            T.StructType(
                [
                    T.StructField("score", T.IntegerType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "release_date",
            T.StructType(
                [
                    T.StructField("coming_soon", T.BooleanType()),
                    T.StructField("date", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "price_overview",
            T.StructType(
                [
                    T.StructField("currency", T.StringType()),
                    T.StructField("initial", T.LongType()),
                    T.StructField("final", T.LongType()),
                    T.StructField("discount_percent", T.IntegerType()),
                    T.StructField("final_formatted", T.StringType()),
                ]
            ),
        ),
        T.StructField("supported_languages", T.StringType()),
    ]
)

STORE_RESPONSES = T.StructType(
    [
        T.StructField("app_key", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("data", STORE_DATA),
    ]
)

_STATS_FIELDS = [
    ("appid", T.LongType()),
    ("timestamp", T.StringType()),
    ("input", T.StringType()),
    ("name", T.StringType()),
    ("developer", T.StringType()),
    ("publisher", T.StringType()),
    ("score_rank", T.StringType()),
    ("positive", T.LongType()),
    ("negative", T.LongType()),
    ("userscore", T.LongType()),
    ("owners", T.StringType()),
    ("average_forever", T.LongType()),
    ("average_2weeks", T.LongType()),
    ("median_forever", T.LongType()),
    ("ccu", T.LongType()),
    ("price", T.StringType()),
    ("initialprice", T.StringType()),
    ("discount", T.StringType()),
    ("languages", T.StringType()),
    ("genre", T.StringType()),
]
STATS_RESPONSES = T.StructType([T.StructField(n, t) for n, t in _STATS_FIELDS])

APP_LISTING = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)

PRICE_POINTS = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Initialprice", T.DoubleType()),
        T.StructField("Finalprice", T.DoubleType()),
        T.StructField("Discount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)

PLAYER_COUNTS = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("Playercount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)

ARCHIVE_APPS = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("appid", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

CURRENCY_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("units_per_usd", T.DoubleType()),
    ]
)

# Raw tables: append-only, one load stamp (`timestamp`) per load run.
RAW_TABLES = {
    "app_listing": APP_LISTING,
    "store_responses": STORE_RESPONSES,
    "stats_responses": STATS_RESPONSES,
    "archive_apps": ARCHIVE_APPS,
    "price_points": PRICE_POINTS,
    "player_counts": PLAYER_COUNTS,
}

TABLES = {
    **RAW_TABLES,
    "landing_files": LANDING_FILES,
    "fetch_log": FETCH_LOG,
    "currency_rates": CURRENCY_RATES,
}

# One element of a store-details landing file: {"<appid>": {success, data}}.
STORE_ANSWER = T.StructType(
    [T.StructField("success", T.BooleanType()), T.StructField("data", STORE_DATA)]
)
STORE_BATCH = T.ArrayType(T.MapType(T.StringType(), STORE_ANSWER))

# A stats-details landing file is an array of flat stats records.
STATS_RECORD = T.StructType(
    [T.StructField(n, t) for n, t in _STATS_FIELDS if n not in ("timestamp", "input")]
)
STATS_BATCH = T.ArrayType(STATS_RECORD)

APPLIST_DOCUMENT = T.StructType(
    [
        T.StructField(
            "applist",
            T.StructType(
                [
                    T.StructField(
                        "apps",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("appid", T.LongType()),
                                    T.StructField("name", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)
