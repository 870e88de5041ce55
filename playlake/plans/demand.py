"""Prices and players together: what an app cost, how many played it, and what a sale changed.

Both histories are first reduced to one row per app and day, which combines
before the shuffle however often an app was sampled. Everything after that
orders an app's own days, so no step holds more than a calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.ranking import with_places

#: Days before a sale that it is compared with.
DAYS_BEFORE = 7


def _known(c: str) -> Column:
    """A measure without NaN."""
    return F.when(~F.isnan(c), F.col(c))


def _app_days(prices: DataFrame, players: DataFrame) -> DataFrame:
    """One row per (app_id, day) of either history.

    ``price`` is the lowest final price, ``discount`` the largest discount;
    ``peak``, ``players`` and ``counted`` are the largest player count, their
    sum and their number.
    """
    day = F.to_date("date").alias("day")
    of_prices = prices.select("app_id", day, _known("final_day_price").alias("price"), _known("discount_percentage").alias("discount"))
    of_players = players.select("app_id", day, F.col("player_count").alias("count"))
    rows = of_prices.unionByName(of_players, allowMissingColumns=True).where("app_id is not null and day is not null")
    return rows.groupBy("app_id", "day").agg(
        F.min("price").alias("price"),
        F.max("discount").alias("discount"),
        F.max("count").alias("peak"),
        F.sum("count").alias("players"),
        F.count("count").alias("counted"),
    )


def price_and_players_daily(prices: DataFrame, players: DataFrame) -> DataFrame:
    """One row per app and day of either history, with the price in force and the day's peak of players.

    A price stays in force until the next day with a known one. Before an
    app's first known price, price, price_day and discount are NULL.
    """
    so_far = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("price").isNotNull(), F.struct("price", "day", "discount"))
    in_force = F.last(known, ignorenulls=True).over(so_far)
    return _app_days(prices, players).select("app_id", "day", "peak", in_force.alias("known")).select(
        "app_id",
        "day",
        "known.price",
        F.col("known.day").alias("price_day"),
        "known.discount",
        F.col("peak").alias("peak_players"),
    )


def discount_player_lift(prices: DataFrame, players: DataFrame) -> DataFrame:
    """One row per sale of an app: its days, its deepest discount and what it did to the mean player count.

    A sale is an unbroken run of days with a discount. ``players_before`` is
    the mean over the week before it without days of an earlier sale.
    """
    days = _app_days(prices, players).withColumn("number", F.datediff("day", F.lit("1970-01-01")))
    on_sale = F.coalesce(F.col("discount") > 0, F.lit(False))
    by_day = Window.partitionBy("app_id").orderBy("number")
    week_before = by_day.rangeBetween(-DAYS_BEFORE, -1)
    days = days.withColumn("on_sale", on_sale).select(
        "app_id",
        "day",
        "discount",
        "on_sale",
        "players",
        "counted",
        # Sale days in a row differ from their count so far by the same number.
        (F.col("number") - F.count_if("on_sale").over(by_day)).alias("sale"),
        F.sum(F.when(~F.col("on_sale"), F.col("players"))).over(week_before).alias("before"),
        F.sum(F.when(~F.col("on_sale"), F.col("counted"))).over(week_before).alias("counted_before"),
    )
    sales = days.where("on_sale").groupBy("app_id", "sale").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("discount").alias("max_discount"),
        F.min_by(F.try_divide("before", "counted_before"), "day").alias("players_before"),
        F.try_divide(F.sum("players"), F.sum("counted")).alias("players_during"),
    )
    lift = F.try_divide("players_during", "players_before").alias("lift")
    return sales.select("app_id", "first_day", "last_day", "max_discount", "players_before", "players_during", lift)


def most_played_chart(players: DataFrame, apps: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` apps of every month by their peak of players, with each one's rank in the month before.

    Equal peaks are ranked by the smaller app_id. ``apps`` gives the names.
    """
    month = F.trunc(F.to_date("date"), "month").alias("month")
    rows = players.where("app_id is not null and date is not null and player_count is not null")
    peaks = rows.groupBy("app_id", month).agg(F.max("player_count").alias("peak"))
    placed = with_places(peaks.withColumn("falling", -F.col("peak")), "month", ["falling", "app_id"])
    ranked = placed.select("month", (F.col("place") + 1).cast("int").alias("rank"), "app_id", "peak")
    before = ranked.select("app_id", F.add_months("month", 1).alias("month"), F.col("rank").alias("previous_rank"))
    chart = ranked.where(F.col("rank") <= top).join(before, ["app_id", "month"], "left")
    return chart.join(apps.select("app_id", "name"), "app_id", "left").select(
        "month", "rank", "app_id", "name", "peak", "previous_rank"
    )


def complete_edition_prices(apps: DataFrame) -> DataFrame:
    """What an app costs together with all its add-ons, and how many of them have no known price.

    ``apps`` has one row per app with name, is_free, usd_price and ``dlc``, the
    ids of its add-ons. An app without a price costs nothing if it is free;
    otherwise, and where an add-on is no app of the table, the price is
    unknown. Apps whose list holds no id but their own give no row.
    """
    free = F.when(F.col("is_free"), F.lit(0.0))
    priced = apps.select("app_id", "name", "dlc", F.coalesce(F.col("usd_price").cast("double"), free).alias("price"))
    addons = priced.select("app_id", F.explode(F.array_distinct("dlc")).alias("addon")).where("addon != app_id")
    prices = priced.select(F.col("app_id").alias("addon"), F.col("price").alias("addon_price"))
    sums = addons.join(prices, "addon", "left").groupBy("app_id").agg(
        F.count("*").cast("int").alias("addons"),
        F.count("addon_price").cast("int").alias("priced"),
        F.sum("addon_price").alias("addon_prices"),
    )
    own = F.when(F.col("price").isNotNull(), 1).otherwise(0)
    total = F.coalesce(F.col("price") + F.col("addon_prices"), "price", "addon_prices")
    return sums.join(priced, "app_id").select(
        "app_id",
        "name",
        "addons",
        (F.col("addons") + 1 - F.col("priced") - own).cast("int").alias("unpriced"),
        total.alias("complete_usd_price"),
    )
