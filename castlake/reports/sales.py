"""Sales reports on daily per-film outlet statistics. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.labels import STATUS_NAMES, map_codes, rating_category
from castlake.operators.grouping import sum_metrics
from castlake.operators.unions import union_all
from castlake.replication.changes import DELETE

METRICS = ("sales", "orders", "customers")


def monthly_sales_report(stats_df: DataFrame, films_df: DataFrame) -> DataFrame:
    """Return monthly totals and month-over-month sales change by status and rating category.

    Rows are pre-aggregated per film so that best sellers do not skew the join.
    """
    film_totals_df = sum_metrics(
        stats_df.filter(F.isnotnull("stat_date")),
        [
            F.trunc("stat_date", "month").alias("month_start"),
            map_codes(F.col("status"), STATUS_NAMES).alias("status_name"),
            "film_id",
        ],
        METRICS,
    )
    ratings_df = films_df.select("film_id", rating_category().alias("rating_category"))
    monthly_df = (
        film_totals_df.join(ratings_df, "film_id", "left")
        .fillna({"rating_category": "Unknown"})
        .groupBy("month_start", "status_name", "rating_category")
        .agg(
            F.sum("total_sales").cast("decimal(22,2)").alias("total_sales"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_customers").alias("total_customers"),
            F.count("film_id").alias("film_count"),
        )
    )
    window = Window.partitionBy("status_name", "rating_category").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    sales_change = F.col("total_sales") - F.lag("total_sales").over(window)
    return monthly_df.withColumn("sales_change", F.when(is_consecutive, sales_change))


def sales_at_list_price(
    stats_df: DataFrame, films_df: DataFrame, cdc_df: DataFrame
) -> DataFrame:
    """Compare revenue with order value at each day's list price, per film and month.

    Each day uses the price in effect at the start of that day. The as-of join aggregates sales and
    changes to one row per film and day each, unions them, and forward-fills the effective price.
    Window partition size is therefore bounded by the number of days, even for the busiest film.
    """
    is_complete = F.isnotnull("sales") & F.isnotnull("orders")
    daily_sales_df = (
        stats_df.dropna(subset=["film_id", "stat_date"])
        .groupBy("film_id", F.col("stat_date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_complete).alias("complete_rows"),
            F.sum(F.when(is_complete, F.col("sales"))).alias("sales"),
            F.sum(F.when(is_complete, F.col("orders"))).alias("orders"),
        )
    )
    effective_date = F.date_add(F.col("changed_at").cast("date"), 1)
    price_changes_df = cdc_df.groupBy("film_id", effective_date.alias("day")).agg(
        F.max("change_id").alias("change_id"),
        F.max_by(F.when(F.col("op") != DELETE, F.col("price")), "change_id").alias(
            "price"
        ),
    )
    timeline_df = union_all(
        [daily_sales_df, price_changes_df, films_df.select("film_id", "price")]
    )

    # The base price has a null day and change_id, so it sorts first and any change overrides it.
    is_sale = F.isnotnull("rows")
    price_version = F.when(~is_sale, F.struct("change_id", "price"))
    effective_version = F.max(price_version).over(
        Window.partitionBy("film_id").orderBy("day")
    )
    daily_df = timeline_df.withColumn("list_price", effective_version["price"]).filter(
        is_sale
    )

    def sum_priced(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.isnotnull("list_price"), value)), F.lit(0))

    priced_rows = sum_priced(F.col("complete_rows"))
    net = sum_priced(F.col("sales"))
    gross = sum_priced(F.col("orders") * F.col("list_price"))
    amounts = {"total_sales": net, "list_value": gross, "discount": gross - net}
    return daily_df.groupBy(
        "film_id", F.trunc("day", "month").alias("month_start")
    ).agg(
        priced_rows.alias("priced_rows"),
        (F.sum("rows") - priced_rows).alias("unpriced_rows"),
        *(amount.cast("decimal(28,2)").alias(name) for name, amount in amounts.items()),
    )
