"""Analytics jobs: rollups, pivots, calendar windows, customer behaviour and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import analytics, forecast, sketches
from starmart.plans.inputs import mart_frames, staged_records, star_frames
from starmart.plans.parsed_lines_sql import PARSED_SALE_LINES_SQL, integer_sql


def revenue_rollup_country_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sales rolled up from store to store country to the grand total."""
    return analytics.revenue_rollup_country_store(staged_records(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with one column per pet category."""
    return analytics.category_month_pivot(staged_records(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue beside the previous month's and the relative change."""
    return analytics.month_over_month_growth(mart_frames(spark, data_dir)["time_sales_mart"])


def running_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue and sales month by month."""
    return analytics.running_yearly_revenue(mart_frames(spark, data_dir)["time_sales_mart"])


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products by revenue in each product category."""
    return analytics.top_products_per_category(staged_records(spark, data_dir), k=3)


def daily_store_revenue_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: revenue, sales and trailing seven-day revenue."""
    return analytics.daily_store_revenue_7day(staged_records(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sales per calendar quarter."""
    star = star_frames(spark, data_dir)
    return analytics.quarterly_sales(star["fact_sales"], star["dim_date"])


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales and revenue per weekday and store country."""
    return analytics.weekday_sales_profile(staged_records(spark, data_dir))


def customer_first_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last sale dates, active days and span."""
    return analytics.customer_first_last_purchase(staged_records(spark, data_dir))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: buying customers and how many had bought before."""
    return analytics.repeat_customer_rate(staged_records(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and their activity in later months."""
    return analytics.cohort_retention(staged_records(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, about 1% standard error)."""
    return analytics.approx_distinct_customers_by_month(staged_records(spark, data_dir))


def approx_sale_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of the amount paid per store country."""
    return analytics.approx_sale_total_quantiles(staged_records(spark, data_dir))


def median_check_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median beside the mean amount paid per store."""
    return analytics.median_check_by_store(staged_records(spark, data_dir))


def pet_type_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by buyer's pet type against product pet category."""
    return analytics.pet_type_category_affinity(staged_records(spark, data_dir))


def age_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers per customer age band and country."""
    return analytics.age_band_revenue(staged_records(spark, data_dir))


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought in the same store visit, with support and lift."""
    return analytics.product_pairs_bought_together(staged_records(spark, data_dir), min_visits=3)


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and returned per product, with the return rate."""
    return analytics.return_rate_by_product(staged_records(spark, data_dir))


def supplier_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed price per supplier and month, with the change from the month before."""
    return analytics.supplier_price_drift(staged_records(spark, data_dir))


def stock_cover_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stock per product and the days it lasts at the recent rate of sale."""
    return analytics.stock_cover_by_product(staged_records(spark, data_dir))


def price_outlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose amount paid is far from quantity times listed price."""
    return analytics.price_outlier_sales(staged_records(spark, data_dir))


def sales_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, sales dated after the line's own expiry date."""
    return analytics.sales_after_expiry(staged_records(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return analytics.customer_rfm_segments(staged_records(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of all sale lines, from one bounded-memory pass."""
    staged = staged_records(spark, data_dir)
    found = sketches.frequent_items(staged, "product_id", share=0.01, error=0.001)
    return found.select(F.col("item").alias("product_id"), F.col("approx_count").alias("approx_lines"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue forecast for the three months after the latest month in the data."""
    staged = staged_records(spark, data_dir)
    return forecast.monthly_revenue_forecast(staged, star_frames(spark, data_dir)["dim_store"], horizon=3)



def store_visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: visits (customer, store, sale day), lines and revenue per visit, single-line share."""
    return analytics.store_visit_baskets(staged_records(spark, data_dir))



def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: months since the last purchase against their own mean gap, flagging lapsed customers."""
    return analytics.customer_churn_flags(staged_records(spark, data_dir))


# Reference SQL (DuckDB, over the landed tables by name) for the calendar and
# customer analytics.  Months are numbered year * 12 + month - 1 so that the
# month before January is December of the year before.

# Revenue, units and sales per calendar quarter; undated lines form one group.
QUARTERLY_SALES_SQL = f"""
WITH {PARSED_SALE_LINES_SQL}
SELECT
    CAST(year(sale_day) AS INTEGER) AS year,
    CAST(quarter(sale_day) AS INTEGER) AS quarter,
    CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue,
    CAST(sum(quantity) AS BIGINT) AS units,
    count(*) AS sales
FROM parsed_lines
GROUP BY ALL
"""

_DATED_MONTHS_SQL = f"""
WITH {PARSED_SALE_LINES_SQL},
months AS (
    SELECT
        CAST(year(sale_day) AS INTEGER) AS year,
        CAST(month(sale_day) AS INTEGER) AS month,
        CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue,
        count(*) AS sales
    FROM parsed_lines
    WHERE sale_day IS NOT NULL
    GROUP BY ALL
)
"""

# Each dated month's revenue beside the calendar month before it and the change.
MONTH_OVER_MONTH_GROWTH_SQL = f"""
{_DATED_MONTHS_SQL}
SELECT
    m.year,
    m.month,
    m.revenue,
    p.revenue AS prev_revenue,
    CASE WHEN p.revenue <> 0
         THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM months AS m
LEFT JOIN months AS p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

# Year-to-date revenue and sales, month by month.
YEAR_TO_DATE_REVENUE_SQL = f"""
{_DATED_MONTHS_SQL}
SELECT
    year,
    month,
    revenue,
    CAST(sum(revenue) OVER to_date AS DECIMAL(18, 2)) AS ytd_revenue,
    CAST(sum(sales) OVER to_date AS BIGINT) AS ytd_sales
FROM months
WINDOW to_date AS (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_CUSTOMER_MONTHS_SQL = f"""
WITH {PARSED_SALE_LINES_SQL},
customer_months AS (
    SELECT DISTINCT customer_key, year(sale_day) * 12 + month(sale_day) - 1 AS month_number
    FROM parsed_lines
    WHERE sale_day IS NOT NULL
),
first_months AS (
    SELECT customer_key, min(month_number) AS first_month
    FROM customer_months
    GROUP BY customer_key
)
"""

# Per dated month: buying customers, those who bought in an earlier month, and the rate.
REPEAT_CUSTOMER_RATE_SQL = f"""
{_CUSTOMER_MONTHS_SQL}
SELECT
    CAST(c.month_number // 12 AS INTEGER) AS year,
    CAST(c.month_number % 12 + 1 AS INTEGER) AS month,
    count(*) AS customers,
    count(*) FILTER (WHERE f.first_month < c.month_number) AS returning,
    CAST(count(*) FILTER (WHERE f.first_month < c.month_number) AS DOUBLE) / count(*) AS repeat_rate
FROM customer_months AS c
JOIN first_months AS f USING (customer_key)
GROUP BY c.month_number
"""

# First-purchase-month cohorts and how many of each buy in each later month.
COHORT_RETENTION_SQL = f"""
{_CUSTOMER_MONTHS_SQL},
cohort_sizes AS (
    SELECT first_month, count(*) AS cohort_size
    FROM first_months
    GROUP BY first_month
)
SELECT
    CAST(f.first_month // 12 AS INTEGER) AS cohort_year,
    CAST(f.first_month % 12 + 1 AS INTEGER) AS cohort_month,
    CAST(c.month_number - f.first_month AS INTEGER) AS months_since,
    s.cohort_size,
    count(*) AS active,
    CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM customer_months AS c
JOIN first_months AS f USING (customer_key)
JOIN cohort_sizes AS s USING (first_month)
GROUP BY f.first_month, c.month_number, s.cohort_size
"""

# Sales, revenue and share of the country's dated lines per store country and ISO weekday.
WEEKDAY_PROFILE_SQL = f"""
WITH {PARSED_SALE_LINES_SQL},
per_day AS (
    SELECT store_country, CAST(isodow(sale_day) AS INTEGER) AS weekday, count(*) AS sales,
           CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue
    FROM parsed_lines
    WHERE sale_day IS NOT NULL
    GROUP BY ALL
)
SELECT store_country, weekday, sales, revenue,
       CAST(sales AS DOUBLE) / sum(sales) OVER (PARTITION BY store_country) AS sales_share
FROM per_day
"""

# Revenue per buyer pet type and product pet category (trimmed, lower-cased),
# with each cell's share of its pet type's revenue.
PET_TYPE_AFFINITY_SQL = rf"""
WITH {PARSED_SALE_LINES_SQL},
cells AS (
    SELECT
        lower(regexp_replace(customer_pet_type, '^\s+|\s+$', '', 'g')) AS pet_type,
        lower(regexp_replace(pet_category, '^\s+|\s+$', '', 'g')) AS pet_category,
        count(*) AS lines,
        CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue
    FROM parsed_lines
    GROUP BY ALL
)
SELECT pet_type, pet_category, lines, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY pet_type) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY pet_type) AS DOUBLE) END AS share
FROM cells
"""

# Monthly revenue with one column per pet category and one for all other lines.
CATEGORY_MONTH_PIVOT_SQL = rf"""
WITH {PARSED_SALE_LINES_SQL},
categorised AS (
    SELECT sale_day, total_price, lower(regexp_replace(pet_category, '^\s+|\s+$', '', 'g')) AS category
    FROM parsed_lines
    WHERE sale_day IS NOT NULL
)
SELECT
    CAST(year(sale_day) AS INTEGER) AS year,
    CAST(month(sale_day) AS INTEGER) AS month,
    CAST(sum(total_price) FILTER (WHERE category = 'dogs') AS DECIMAL(18, 2)) AS dogs,
    CAST(sum(total_price) FILTER (WHERE category = 'cats') AS DECIMAL(18, 2)) AS cats,
    CAST(sum(total_price) FILTER (WHERE category = 'birds') AS DECIMAL(18, 2)) AS birds,
    CAST(sum(total_price) FILTER (WHERE category = 'fish') AS DECIMAL(18, 2)) AS fish,
    CAST(sum(total_price) FILTER (WHERE category = 'reptiles') AS DECIMAL(18, 2)) AS reptiles,
    CAST(sum(total_price) FILTER (WHERE category = 'small pets') AS DECIMAL(18, 2)) AS small_pets,
    CAST(sum(total_price) FILTER (
        WHERE category IS NULL OR category NOT IN ('dogs', 'cats', 'birds', 'fish', 'reptiles', 'small pets')
    ) AS DECIMAL(18, 2)) AS other_categories
FROM categorised
GROUP BY ALL
"""

# Lines, distinct customers and revenue per customer country and age band of each line.
AGE_BAND_REVENUE_SQL = f"""
WITH {PARSED_SALE_LINES_SQL},
aged AS (
    SELECT customer_country, customer_key, total_price, {integer_sql("customer_age")} AS age
    FROM parsed_lines
)
SELECT
    customer_country AS country,
    CASE
        WHEN age BETWEEN 0 AND 17 THEN '<18'
        WHEN age BETWEEN 18 AND 29 THEN '18-29'
        WHEN age BETWEEN 30 AND 44 THEN '30-44'
        WHEN age BETWEEN 45 AND 59 THEN '45-59'
        WHEN age BETWEEN 60 AND 74 THEN '60-74'
        WHEN age BETWEEN 75 AND 120 THEN '75+'
        ELSE 'unknown'
    END AS band,
    count(*) AS lines,
    count(DISTINCT customer_key) AS customers,
    CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue
FROM aged
GROUP BY ALL
"""
