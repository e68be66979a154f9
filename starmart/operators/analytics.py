"""Sales analytics over the staged lines and the marts.

Rollups, pivots, calendar windows, customer behaviour, approximate
aggregates and basket analysis.  Windows are only used over partitions of a
bounded size (a year's months, a store's days, a country's weekdays);
orderings over all customers use distributed global positions instead of a
one-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import MONEY_TYPE, avg_money, normal_text, parse_int, sum_money
from starmart.operators.relational import distributed_ntile

# Pet categories that get their own pivot column: (column, category text).
PIVOT_CATEGORIES = (
    ("dogs", "Dogs"),
    ("cats", "Cats"),
    ("birds", "Birds"),
    ("fish", "Fish"),
    ("reptiles", "Reptiles"),
    ("small_pets", "Small Pets"),
)

# Customer age bands: (label, lowest age, highest age).
AGE_BANDS = (
    ("<18", 0, 17),
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-59", 45, 59),
    ("60-74", 60, 74),
    ("75+", 75, 120),
)


def _dated(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("sale_date").isNotNull())


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def revenue_rollup_country_store(staged: DataFrame) -> DataFrame:
    """Revenue and sales at store, store-country and grand-total level in one result."""
    rolled = staged.rollup("store_country", "store_id").agg(
        sum_money("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "store_country", "store_id", "revenue", "sales")


def category_month_pivot(staged: DataFrame) -> DataFrame:
    """Monthly revenue with one column per pet category and one for all others."""
    category = normal_text("pet_category")
    known = [text.lower() for _, text in PIVOT_CATEGORIES]
    cells = [
        sum_money(F.when(category == text.lower(), F.col("total_price"))).alias(name)
        for name, text in PIVOT_CATEGORIES
    ]
    other = sum_money(
        F.when(category.isNull() | ~category.isin(*known), F.col("total_price"))
    ).alias("other_categories")
    return (
        _dated(staged)
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(*cells, other)
    )


def month_over_month_growth(time_mart: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous calendar month's and the relative change."""
    months = time_mart.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", F.col("total_revenue").alias("revenue"), _month_index(F.col("year"), F.col("month")).alias("_m")
    )
    previous = months.select((F.col("_m") + 1).alias("_m"), F.col("revenue").alias("prev_revenue"))
    joined = months.join(previous, "_m", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double")) / F.col("prev_revenue").cast("double"),
    )
    return joined.select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def running_yearly_revenue(time_mart: DataFrame) -> DataFrame:
    """Year-to-date revenue and sales, month by month (a window over one year's months)."""
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        time_mart.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select("year", "month", F.col("total_revenue").alias("revenue"), "order_count")
        .select(
            "year",
            "month",
            "revenue",
            F.sum("revenue").over(ytd).cast(MONEY_TYPE).alias("ytd_revenue"),
            F.sum("order_count").over(ytd).alias("ytd_sales"),
        )
    )


def top_products_per_category(staged: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category (NULL revenue last, ties by product id).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per category.
    """
    per_product = staged.groupBy(F.col("product_category").alias("category"), "product_id").agg(
        sum_money("total_price").alias("revenue")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "revenue")
    )


def daily_store_revenue_7day(staged: DataFrame) -> DataFrame:
    """Per store and sale day: that day's revenue and sales, and the trailing seven-day revenue.

    Lines are reduced to one row per store and day first; the window then
    ranges over calendar days of one store.
    """
    daily = _dated(staged).groupBy("store_id", "sale_date").agg(
        sum_money("total_price").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    day = F.unix_date("sale_date")
    w = Window.partitionBy("store_id").orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "store_id", "sale_date", "revenue", "sales", F.sum("revenue").over(w).cast(MONEY_TYPE).alias("revenue_7d")
    )


def quarterly_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, units and sales per calendar quarter of the date dimension (undated as one group)."""
    per_day = fact.groupBy("date_id").agg(
        F.sum("total_price").alias("_rev"), F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_day.join(dim_date.select("date_id", "year", "quarter"), "date_id", "left")
        .groupBy("year", "quarter")
        .agg(
            F.sum("_rev").cast(MONEY_TYPE).alias("revenue"),
            F.sum("_units").cast("bigint").alias("units"),
            F.sum("_rows").alias("sales"),
        )
    )


def weekday_sales_profile(staged: DataFrame) -> DataFrame:
    """Sales, revenue and share of the country's dated sales per ISO weekday and store country."""
    per_day = (
        _dated(staged)
        .groupBy("store_country", (F.weekday("sale_date") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("sales"), sum_money("total_price").alias("revenue"))
    )
    country = Window.partitionBy("store_country")
    return per_day.withColumn("sales_share", F.col("sales") / F.sum("sales").over(country))


def customer_first_last_purchase(staged: DataFrame) -> DataFrame:
    """First and last sale dates, active days and span per customer with a dated line."""
    return (
        staged.groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count_distinct("sale_date").alias("active_days"),
            F.count(F.lit(1)).alias("sales"),
        )
        .where(F.col("first_sale").isNotNull())
        .select(
            "customer_id",
            "first_sale",
            "last_sale",
            "active_days",
            F.datediff("last_sale", "first_sale").alias("span_days"),
            "sales",
        )
    )


def _customer_months(staged: DataFrame) -> DataFrame:
    """Distinct (customer, month index) pairs of dated lines, with each customer's first month."""
    months = (
        _dated(staged)
        .select("customer_id", _month_index(F.year("sale_date"), F.month("sale_date")).alias("_m"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    return months.join(first, "customer_id")


def repeat_customer_rate(staged: DataFrame) -> DataFrame:
    """Per month: customers who bought, and how many of them had bought in an earlier month."""
    per_month = (
        _customer_months(staged)
        .groupBy("_m")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_first") < F.col("_m")).alias("returning"))
    )
    return per_month.select(
        (F.floor(F.col("_m") / 12)).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        "customers",
        "returning",
        (F.col("returning") / F.col("customers")).alias("repeat_rate"),
    )


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying in each later month."""
    active = (
        _customer_months(staged)
        .groupBy("_first", (F.col("_m") - F.col("_first")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = active.where(F.col("months_since") == 0).select("_first", F.col("active").alias("cohort_size"))
    return active.join(sizes, "_first").select(
        (F.floor(F.col("_first") / 12)).cast("int").alias("cohort_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def approx_distinct_customers_by_month(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ estimated distinct customers per sale month."""
    return (
        _dated(staged)
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        )
    )


def approx_sale_total_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount paid, per store country.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values with rank error at most ``lines / accuracy``.
    """
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        staged.where(F.col("total_price").isNotNull())
        .groupBy("store_country")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("store_country", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def median_check_by_store(staged: DataFrame) -> DataFrame:
    """Exact median and mean amount paid per store.

    Lines are first counted per (store, amount), so the ordered pass walks
    distinct amounts rather than lines; the middle ranks are then found from
    running counts.
    """
    priced = staged.where(F.col("total_price").isNotNull())
    values = priced.groupBy("store_id", "total_price").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy("store_id").orderBy("total_price").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("store_id")
    ranked = values.select(
        "store_id",
        "total_price",
        F.sum("_n").over(ordered).alias("_cum"),
        F.sum("_n").over(whole).alias("_lines"),
    )
    low_rank = F.floor((F.col("_lines") + 1) / 2)
    high_rank = F.floor(F.col("_lines") / 2) + 1
    middle = ranked.groupBy("store_id").agg(
        F.first("_lines").alias("lines"),
        F.min(F.when(F.col("_cum") >= low_rank, F.col("total_price"))).alias("_low"),
        F.min(F.when(F.col("_cum") >= high_rank, F.col("total_price"))).alias("_high"),
    )
    means = priced.groupBy("store_id").agg(avg_money("total_price").alias("mean_check"))
    return middle.join(means, "store_id").select(
        "store_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.when(F.col("lines") % 2 == 1, F.col("_low"))
        .otherwise(F.round((F.col("_low") + F.col("_high")) / 2, 2))
        .cast(MONEY_TYPE)
        .alias("median_check"),
        "mean_check",
    )


def pet_type_category_affinity(staged: DataFrame) -> DataFrame:
    """Revenue by buyer's pet type against product pet category, with each cell's share of the pet type."""
    cells = staged.groupBy(
        normal_text("customer_pet_type").alias("pet_type"), normal_text("pet_category").alias("pet_category")
    ).agg(F.count(F.lit(1)).alias("lines"), sum_money("total_price").alias("revenue"))
    per_type = F.sum("revenue").over(Window.partitionBy("pet_type"))
    share = F.when(per_type != 0, F.col("revenue").cast("double") / per_type.cast("double"))
    return cells.withColumn("share", share)


def age_band(age: Column) -> Column:
    """Age band label; 'unknown' for a NULL age or one outside 0-120."""
    band = F.when(age.isNull() | (age < 0) | (age > 120), F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        band = band.when((age >= low) & (age <= high), F.lit(label))
    return band


def age_band_revenue(staged: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue per customer country and age band."""
    return staged.groupBy(F.col("customer_country").alias("country"), age_band(F.col("age")).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        sum_money("total_price").alias("revenue"),
    )


def product_pairs_bought_together(staged: DataFrame, min_visits: int = 3, visit_chunk: int = 1024) -> DataFrame:
    """Product pairs bought in the same visit (customer, store, day) at least ``min_visits`` times.

    Products seen in fewer than ``min_visits`` visits cannot be part of such
    a pair and are dropped before pairing.  Pairs are formed by a self-join
    of visit products on the visit.  A visit with more than ``visit_chunk``
    products (the walk-in account at a busy store) is split: its first-side
    products are spread over ``ceil(products / visit_chunk)`` salts by a hash
    of the product, and its second-side products are copied once per salt,
    so every pair is still made exactly once but no join key holds more than
    ``visit_chunk`` first-side products.  The salt is a hash, not a random
    number, so a recomputed task after a lost executor gives the same rows.
    """
    visit = ["customer_id", "store_id", "sale_date"]
    baskets = _dated(staged).select(*visit, "product_id").distinct()
    # All visits, as a scalar subquery that Spark evaluates once.
    total_visits = baskets.select(*visit).distinct().select(F.count(F.lit(1))).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("visits"))
    frequent = per_product.where(F.col("visits") >= min_visits)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy(*visit).agg(F.count(F.lit(1)).alias("size"))
    salts = F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(visit_chunk))).cast("int")
    sized = kept.join(sizes, visit, "left").withColumn("salts", salts)
    a = sized.select(
        *visit,
        F.col("product_id").alias("product_a"),
        F.pmod(F.xxhash64("product_id"), F.col("salts")).cast("int").alias("salt"),
    )
    b = sized.select(
        *visit,
        F.col("product_id").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
    )
    pairs = (
        a.join(b, [*visit, "salt"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_visits)
    )
    va = frequent.select(F.col("product_id").alias("product_a"), F.col("visits").alias("visits_a"))
    vb = frequent.select(F.col("product_id").alias("product_b"), F.col("visits").alias("visits_b"))
    return (
        pairs.join(va, "product_a")
        .join(vb, "product_b")
        .select(
            "product_a",
            "product_b",
            "together",
            "visits_a",
            "visits_b",
            (
                F.col("together").cast("double") * total_visits / (F.col("visits_a").cast("double") * F.col("visits_b"))
            ).alias("lift"),
        )
    )


def return_rate_by_product(staged: DataFrame) -> DataFrame:
    """Units sold and returned (negative quantities) per product, with the return rate."""
    q = F.col("quantity")
    agg = (
        staged.where(q.isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned_units"),
            F.count_if(q < 0).alias("return_lines"),
        )
    )
    return agg.withColumn(
        "return_rate", F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    )


def price_outlier_sales(staged: DataFrame, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Lines whose amount paid is far from quantity times the listed price on the same line."""
    considered = staged.where(
        (F.col("quantity") > 0) & (F.col("unit_price") > 0) & F.col("total_price").isNotNull()
    )
    ratio = (F.col("total_price") / (F.col("quantity") * F.col("unit_price"))).cast("double")
    return (
        considered.withColumn("ratio", ratio)
        .where((F.col("ratio") > high) | (F.col("ratio") < low))
        .select("source_file", "id", "received_at", "product_id", "quantity", "unit_price", "total_price", "ratio")
    )


def sales_after_expiry(staged: DataFrame) -> DataFrame:
    """Per product, lines dated after the expiry date given on the same line."""
    return (
        staged.where(F.col("sale_date") > F.col("expiry_date"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_money("total_price").alias("revenue"),
            F.max("sale_date").alias("latest_sale"),
        )
    )


def customer_rfm_segments(staged: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles (1-5) per customer with a dated line.

    Each quintile is an exact ``ntile(5)`` over all customers (ties broken by
    customer id), computed from distributed global positions.
    """
    # The latest sale day in the data, as a scalar subquery that Spark evaluates once.
    as_of = _dated(staged).select(F.max("sale_date")).scalar()
    per_customer = (
        staged.groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(F.coalesce(F.col("total_price"), F.lit(0).cast(MONEY_TYPE))).cast(MONEY_TYPE).alias("monetary"),
        )
        .where(F.col("_last").isNotNull())
        .select(
            "customer_id",
            F.datediff(as_of, "_last").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    scored = distributed_ntile(
        per_customer, [F.col("recency_days").desc(), F.col("customer_id")], 5, "r_score"
    )
    scored = distributed_ntile(scored, [F.col("frequency").asc(), F.col("customer_id")], 5, "f_score")
    scored = distributed_ntile(scored, [F.col("monetary").asc(), F.col("customer_id")], 5, "m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "segment"
        ),
    )



def store_visit_baskets(staged: DataFrame) -> DataFrame:
    """Per store: visits, lines and revenue per visit, and the share of single-line visits.

    The exports carry no receipt number, so a visit is one customer at one
    store on one sale day; undated lines belong to no visit.  Lines are summed
    per visit and visits per store, both combinable aggregates, so a hot
    customer such as a shared walk-in account is reduced before each shuffle.
    ``mean_visit_revenue`` is the exact mean of each visit's summed amount
    over visits with at least one parsed amount.
    """
    visits = _dated(staged).groupBy("store_id", "customer_id", "sale_date").agg(
        F.first("store_name", ignorenulls=True).alias("_name"),
        F.first("store_city", ignorenulls=True).alias("_city"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("total_price").alias("_revenue"),
    )
    per_store = visits.groupBy("store_id").agg(
        F.first("_name", ignorenulls=True).alias("store_name"),
        F.first("_city", ignorenulls=True).alias("store_city"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("_lines").alias("lines"),
        F.sum(F.when(F.col("_lines") == 1, 1).otherwise(0)).alias("single_line_visits"),
        sum_money("_revenue").alias("revenue"),
        avg_money("_revenue").alias("mean_visit_revenue"),
    )
    return per_store.select(
        "store_id",
        "store_name",
        "store_city",
        "visits",
        "lines",
        "revenue",
        (F.col("lines") / F.col("visits")).alias("lines_per_visit"),
        "mean_visit_revenue",
        (F.col("single_line_visits") / F.col("visits")).alias("single_line_share"),
    )


def customer_churn_flags(staged: DataFrame, gap_factor: float = 2.0, single_month_limit: int = 12) -> DataFrame:
    """Per customer with a dated line: purchase months, the mean gap between them, and a lapse flag.

    Months are calendar months with at least one of the customer's dated
    lines.  The mean gap between consecutive purchase months telescopes to
    ``(last - first) / (months - 1)``, so no per-customer ordering is needed:
    lines are reduced to distinct (customer, month) pairs and those to one row
    per customer, both combinable aggregates.  ``months_since_last`` counts from
    the data's latest sale month.  A customer has lapsed when that exceeds
    ``gap_factor`` times their mean gap or, with a single purchase month,
    ``single_month_limit``.
    """
    dated = _dated(staged)
    # The data's latest sale month, as a scalar subquery that Spark evaluates once.
    as_of = dated.select(F.max(_month_index(F.year("sale_date"), F.month("sale_date")))).scalar()
    months = dated.select(
        "customer_id", "sale_date", _month_index(F.year("sale_date"), F.month("sale_date")).alias("_m")
    )
    per_month = months.groupBy("customer_id", "_m").agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
    per_customer = per_month.groupBy("customer_id").agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count(F.lit(1)).alias("active_months"),
        F.min("_m").alias("_first_m"),
        F.max("_m").alias("_last_m"),
    )
    mean_gap = F.when(
        F.col("active_months") > 1, (F.col("_last_m") - F.col("_first_m")) / (F.col("active_months") - 1)
    )
    since = (as_of - F.col("_last_m")).cast("int")
    return per_customer.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        F.col("active_months").cast("int").alias("active_months"),
        mean_gap.cast("double").alias("mean_gap_months"),
        since.alias("months_since_last"),
    ).withColumn(
        "lapsed",
        F.when(
            F.col("mean_gap_months").isNotNull(),
            F.col("months_since_last") > F.lit(gap_factor) * F.col("mean_gap_months"),
        ).otherwise(F.col("months_since_last") > single_month_limit),
    )


def supplier_price_drift(staged: DataFrame) -> DataFrame:
    """Mean listed unit price per supplier and sale month, and its change from the calendar month before.

    Every line counts once with its own listed price, returns and repeats included.
    """
    monthly = (
        _dated(staged)
        .groupBy("supplier_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("unit_price").cast(MONEY_TYPE).alias("mean_price"))
    )
    index = _month_index(F.col("year"), F.col("month"))
    by_month = Window.partitionBy("supplier_id").orderBy("year", "month")
    previous = F.when(F.lag(index).over(by_month) == index - 1, F.lag("mean_price").over(by_month))
    return monthly.withColumn("prev_mean_price", previous).withColumn(
        "price_change", (F.col("mean_price") - F.col("prev_mean_price")).cast(MONEY_TYPE)
    )


def stock_cover_by_product(staged: DataFrame, days: int = 90) -> DataFrame:
    """Latest stock of every product and how many days it lasts at the rate of the last ``days`` days.

    The days end with the latest landing.  The latest line with a stock value
    counts, and of lines that tie there, such as ids 7 and 07, the smallest stock.  Products without
    recent sales stay, with no cover.
    """
    stock = parse_int("product_quantity")
    number = F.col("id").try_cast("decimal(38,0)")
    line = F.struct(
        "received_at", "source_file", number.isNull().alias("no_number"), number.alias("number"),
        F.when(number.isNull(), F.col("id")).alias("text_id"),
        (-stock.cast("long")).alias("less_stock"),
    )
    as_of = staged.select(F.max("received_at").cast("date")).scalar()
    recent = (F.col("sale_date") > F.date_sub(as_of, days)) & (F.col("sale_date") <= as_of)
    products = staged.groupBy("product_id").agg(
        F.max(F.when(stock.isNotNull(), line)).alias("latest"),
        F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).cast("long").alias("units_sold"),
    )
    stock_now = (-F.col("latest.less_stock")).cast("int")
    return products.select("product_id", stock_now.alias("stock"), "units_sold").withColumn(
        "days_of_cover",
        F.when(F.col("units_sold") > 0, F.col("stock").cast("double") * days / F.col("units_sold")),
    )
