"""DuckDB SQL queries for the reports."""

from __future__ import annotations

from martwright.functions.sql import (
    to_date_key,
    normalize_text,
    sum_money,
    total,
    to_utc,
)
from martwright.operators.calendar import DAY_NAMES
from martwright.operators.sql import DATED_FACTS, SALES, TIMED_ORDERS

_REVENUE = f"{sum_money('revenue')} AS revenue"
_PERIODS = 'year(order_date)::INT AS "year", quarter(order_date)::INT AS "quarter", month(order_date)::INT AS "month"'

SALES_MART = f"""
WITH {SALES}
SELECT order_id, order_date, {_PERIODS}, isodow(order_date)::INT AS day_of_week, user_id, city, state,
       product_id, title, category, vendor, price, quantity, discount, revenue
FROM all_sales"""

CALENDAR_ROLLUP = f"""
WITH {SALES}
SELECT CASE WHEN "year" IS NULL THEN 'total' WHEN "quarter" IS NULL THEN 'year' WHEN "month" IS NULL THEN 'quarter'
            ELSE 'month' END AS level,
       "year", "quarter", "month", count(*) AS order_count, {total("quantity")} AS units,
       {sum_money("discount")} AS discounts, {_REVENUE}
FROM (SELECT *, {_PERIODS} FROM sales) GROUP BY ROLLUP ("year", "quarter", "month") HAVING count(*) > 0"""

DAILY_TREND = f"""
WITH {SALES},
daily AS (
    SELECT date_, count(order_date) AS order_count, {_REVENUE}
    FROM calendar LEFT JOIN sales ON date_ = order_date GROUP BY date_)
SELECT *, sum(revenue) OVER (ORDER BY date_ ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY year(date_) ORDER BY date_) AS revenue_ytd
FROM daily"""

MONTHLY_GROWTH = f"""
WITH {SALES},
monthly AS (SELECT category, date_trunc('month', order_date)::DATE AS month_start, {_REVENUE} FROM sales GROUP BY ALL)
SELECT n.*, m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
       CASE WHEN y.revenue > 0 THEN (n.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE END AS yearly_growth
FROM monthly n
LEFT JOIN monthly m ON m.category IS NOT DISTINCT FROM n.category AND m.month_start = n.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category IS NOT DISTINCT FROM n.category AND y.month_start = n.month_start - INTERVAL 1 YEAR"""

_WEEKDAY_MEANS = ",\n".join(
    f"""{total(f"if(dayname(order_date) = '{day_name}', quantity, 0)")}
        / (SELECT nullif(count(*), 0) FROM calendar WHERE dayname(date_) = '{day_name}') AS {day_name.lower()}"""
    for day_name in DAY_NAMES
)

WEEKDAY_UNITS = (
    f"WITH {SALES} SELECT category, {_WEEKDAY_MEANS} FROM sales GROUP BY category"
)

STATE_CATEGORY_TOTALS = f"""
WITH {SALES}
SELECT ['state_category', 'state', 'category', 'total'][grouping(state, category) + 1] AS level, state, category,
       count(*) AS order_count, count(DISTINCT user_sk) AS buyers, {_REVENUE}
FROM all_sales GROUP BY CUBE (state, category) HAVING count(*) > 0"""

BEST_SELLERS = f"""
WITH {SALES},
totals AS (
    SELECT "year", "quarter", category, product_id, {total("quantity")} AS units, {_REVENUE}
    FROM (SELECT *, {_PERIODS} FROM sales) WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT "year", "quarter", category,
       (row_number() OVER (PARTITION BY "year", "quarter", category ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, units, revenue
FROM totals QUALIFY place <= 10"""

VENDOR_TOTALS = f"""
WITH {SALES},
totals AS (
    SELECT {normalize_text("regexp_replace(vendor, ' +', ' ', 'g')")} AS vendor_key, count(*) AS order_count,
           count(*) FILTER (quantity < 0) AS return_count, count(DISTINCT product_id) AS products,
           count(DISTINCT user_sk) AS buyers, {_REVENUE}
    FROM all_sales GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER () > 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS revenue_share
FROM totals"""

ABC_CLASSES = f"""
WITH {SALES},
totals AS (
    SELECT product_id, {_REVENUE} FROM all_sales WHERE product_id IS NOT NULL GROUP BY ALL HAVING sum(revenue) > 0)
SELECT product_id, row_number() OVER w AS place, revenue, sum(revenue) OVER w AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM totals WINDOW w AS (ORDER BY revenue DESC, product_id)"""

RESTATED_SALES = f"""
WITH {SALES},
in_force AS (
    FROM versions WHERE is_current = 1 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_sk) = 1)
SELECT s.category AS sold_category, c.category AS current_category, count(*) AS order_count,
       count(*) FILTER (s.price != c.price) AS repriced_count, {sum_money("revenue")} AS revenue_as_sold,
       {sum_money("c.price::DECIMAL(38, 2) * quantity - coalesce(discount, 0)")} AS revenue_restated
FROM all_sales s JOIN in_force c USING (product_id) WHERE revenue IS NOT NULL AND c.price IS NOT NULL GROUP BY ALL"""

UNSOLD_PRODUCTS = f"""
WITH {DATED_FACTS},
sold AS (FROM dated_facts WHERE quantity > 0),
listed AS (
    SELECT product_id, max(title) AS title FROM stored_products
    WHERE is_current = 1 AND product_id IS NOT NULL GROUP BY ALL),
last_sales AS (
    SELECT product_id, max(order_date) AS last_sold FROM sold JOIN stored_products USING (product_sk) GROUP BY ALL)
FROM (SELECT product_id, title, last_sold, ((SELECT max(order_date) FROM sold) - last_sold)::INT AS idle_days
      FROM listed LEFT JOIN last_sales USING (product_id))
WHERE coalesce(idle_days >= 90, true)"""

DISCOUNT_UPLIFT = f"""
WITH {SALES}
SELECT category, count(*) FILTER (NOT cheaper) AS plain_count, count(*) FILTER (cheaper) AS discounted_count,
       {sum_money("if(cheaper, discount, 0)")} AS discount_total,
       avg(quantity) FILTER (NOT cheaper) AS plain_mean_units, avg(quantity) FILTER (cheaper) AS discounted_mean_units,
       discounted_mean_units / plain_mean_units AS uplift
FROM (SELECT *, coalesce(discount, 0) > 0 AS cheaper FROM all_sales WHERE quantity > 0) GROUP BY category"""

SALES_BY_AGE = f"""
WITH {SALES},
aged AS (
    SELECT *, year(order_date) - year(birth_date)
              - (strftime(order_date, '%m%d') < strftime(birth_date, '%m%d'))::INT AS years_old
    FROM sales)
SELECT year(order_date)::INT AS "year", if(years_old BETWEEN 0 AND 109, years_old // 10 * 10, NULL)::INT AS age_band,
       count(*) AS order_count, count(DISTINCT user_sk) AS buyers, {_REVENUE}
FROM aged GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {DATED_FACTS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_sk, date_trunc('month', min({to_utc("created_at")}))::DATE AS cohort_month FROM stored_users
          WHERE user_sk IS NOT NULL GROUP BY ALL))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT user_sk) AS buyers, buyers / cohort_size AS retention
FROM cohorts JOIN dated_facts USING (user_sk) WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size"""

RFM_SCORES = f"""
WITH {SALES},
buyers AS (
    SELECT user_sk, ((SELECT max(order_date) FROM sales) - max(order_date))::INT AS recency_days,
           count(DISTINCT order_date) AS active_days, {_REVENUE}
    FROM sales GROUP BY user_sk)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers"""

GROWTH_ACCOUNTING = f"""
WITH {DATED_FACTS},
active AS (
    SELECT DISTINCT user_sk, date_trunc('month', order_date)::DATE AS month_start, true AS buys FROM dated_facts),
grid AS (
    FROM (SELECT DISTINCT user_sk FROM active),
         (SELECT DISTINCT date_trunc('month', date_)::DATE AS month_start FROM calendar)),
states AS (
    SELECT month_start, buys, lag(buys) OVER w AS bought, count(buys) OVER w AS so_far
    FROM grid LEFT JOIN active USING (user_sk, month_start) WINDOW w AS (PARTITION BY user_sk ORDER BY month_start))
SELECT month_start, count(buys) AS active_buyers, count(buys) FILTER (so_far = 1) AS new_buyers,
       count(buys) FILTER (bought) AS retained_buyers,
       count(buys) FILTER (so_far > 1 AND bought IS NULL) AS returned_buyers,
       count(bought) FILTER (buys IS NULL) AS lapsed_buyers
FROM states GROUP BY month_start"""

OVERSIZED_ORDERS = """
WITH judged AS (FROM order_drops WHERE product_id IS NOT NULL AND quantity > 0),
quartiles AS (
    SELECT product_id, quantile_disc(quantity, 0.25) AS q1, quantile_disc(quantity, 0.75) AS q3
    FROM judged GROUP BY ALL HAVING count(*) >= 20)
SELECT id AS order_id, drop_date, product_id, quantity, q1, q3, q3 + 3 * greatest(q3 - q1, 1)::BIGINT AS upper_fence
FROM judged JOIN quartiles USING (product_id) WHERE quantity > upper_fence"""

ORDERS_BY_LOCAL_DAY = f"""
WITH {TIMED_ORDERS},
zoned AS (
    SELECT *, timezone(time_zone, timezone('UTC', ordered_at))::DATE AS local_day
    FROM timed_orders, (VALUES ('UTC'), ('America/Los_Angeles'), ('Asia/Tokyo')) zones(time_zone)
    WHERE ordered_at IS NOT NULL)
SELECT time_zone, {to_date_key("local_day")} AS date_sk, count(*) AS order_count, {total("quantity")} AS units,
       count(*) FILTER (local_day != order_day) AS shifted_count
FROM zoned GROUP BY ALL"""

MILESTONES = f"""
WITH {DATED_FACTS},
purchases AS (
    SELECT user_sk, list_sort(list(DISTINCT order_date)) AS days FROM dated_facts WHERE quantity > 0 GROUP BY ALL),
first_returns AS (SELECT user_sk, min(order_date) AS first_return FROM dated_facts WHERE quantity < 0 GROUP BY ALL)
SELECT user_sk, signup, days[1] AS first_purchase, days[2] AS second_purchase, days[-1] AS last_purchase, first_return,
       (days[1] - signup)::INT AS days_to_first, (days[2] - days[1])::INT AS days_to_second
FROM (SELECT user_sk, min({to_utc("created_at")})::DATE AS signup FROM stored_users WHERE user_sk IS NOT NULL GROUP BY ALL)
LEFT JOIN purchases USING (user_sk) LEFT JOIN first_returns USING (user_sk)"""

PRODUCT_MONTHS = f"""
WITH {SALES},
months AS (SELECT DISTINCT date_trunc('month', date_)::DATE AS month_start FROM calendar)
SELECT product_id, month_start, {total("if(order_date >= month_start, quantity, 0)")} AS units,
       {sum_money("if(order_date >= month_start, revenue, 0)")} AS revenue,
       {total("quantity")} AS units_to_date, {sum_money("revenue")} AS revenue_to_date
FROM sales JOIN months ON order_date <= last_day(month_start)
WHERE product_id IS NOT NULL GROUP BY product_id, month_start"""
