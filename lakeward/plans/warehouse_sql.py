"""Reference SQL for the warehouse queries, as an independent statement of their results.

Each constant is one DuckDB statement over the delivered tables registered as
views under their own names (``order_extract``, ``extract_manifest``,
``raw_csv_lines``). The statements share a chain of common table expressions that
restates typing, bronze, silver and gold in plain SQL; tests run them and
compare with the Spark jobs. Ratios are computed on scaled integers and rounded
once, half away from zero, as the jobs do.
"""

from __future__ import annotations

from lakeward.schemas import BUSINESS_FIELDS, DIM_CUSTOMER_ATTRS, DIM_LOCATION_ATTRS, DIM_PRODUCT_ATTRS
from pyspark.sql import types as T


def _sql_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "INTEGER"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.DateType):
        return "DATE"
    return "VARCHAR"


def _typed_expr(name: str, dtype: T.DataType, max_chars: int | None) -> str:
    c = name
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
    if isinstance(dtype, T.DecimalType):
        return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?') "
                f"THEN TRY_CAST({c} AS {_sql_type(dtype)}) END")
    if isinstance(dtype, T.DateType):
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) "
                f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN TRY_CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END")
    return f"CASE WHEN length({c}) <= {max_chars} THEN {c} END"


_COLS = [n for n, _, _ in BUSINESS_FIELDS]
_TEXT = [n for n, t, _ in BUSINESS_FIELDS if isinstance(t, T.StringType)]


def _nf(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


def _vk(c: str) -> str:
    return f"rtrim({c}, ' ')" if c in _TEXT else c


def ratio_sql(num: str, num_scale: int, den: str, den_scale: int, scale: int, precision: int,
              multiplier: int = 1) -> str:
    """multiplier * num / den rounded half away from zero to ``scale``, as DECIMAL(precision, scale)."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    a = f"(abs({n}) * {10 ** den_scale * multiplier * 10 ** scale})"
    b = f"(abs({d}) * {10 ** num_scale})"
    q = f"((2 * {a} + {b}) // (2 * {b}))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -{q} ELSE {q} END)"
    width = 38 - (scale + 1) - 1
    unit = f"CAST('1e-{scale}' AS DECIMAL({scale + 1},{scale}))" if scale else "CAST(1 AS DECIMAL(1,0))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL({width},0)) * {unit} AS DECIMAL({precision},{scale})) END)")


_TYPED_SELECT = ",\n    ".join(f"{_typed_expr(n, t, m)} AS {n}" for n, t, m in BUSINESS_FIELDS)
_FAILURES = ", ".join(
    f"CASE WHEN {n} IS NULL OR ({_typed_expr(n, t, m)}) IS NULL THEN '{n}' END" if n == "row_id" else
    f"CASE WHEN {n} IS NOT NULL AND ({_typed_expr(n, t, m)}) IS NULL THEN '{n}' END"
    for n, t, m in BUSINESS_FIELDS)

_REQUIRED = ["order_id", "order_date", "ship_date", "customer_id", "customer_name", "country", "city",
             "state", "region", "product_id", "sub_category", "product_name", "profit"]
_SHIP = "('Standard Class', 'Second Class', 'First Class', 'Same Day')"
_SEG = "('Consumer', 'Corporate', 'Home Office')"
_CAT = "('Office Supplies', 'Furniture', 'Technology')"


def _rules(lower: bool = False) -> list[tuple[str, str, list[str]]]:
    def dom(c: str, values: str) -> str:
        if lower:
            return f"lower(rtrim({c}, ' ')) IN {values.lower()}"
        return f"rtrim({c}, ' ') IN {values}"
    rules = [(f"not_null_{c}", f"{c} IS NOT NULL", []) for c in _REQUIRED]
    rules += [
        ("ship_after_order", "ship_date >= order_date", ["ship_date", "order_date"]),
        ("ship_mode_domain", dom("ship_mode", _SHIP), []),
        ("segment_domain", dom("segment", _SEG), []),
        ("category_domain", dom("category", _CAT), []),
        ("quantity_positive", "quantity > 0", []),
        ("sales_positive", "sales > 0", []),
        ("discount_range", "discount BETWEEN 0 AND 1", []),
        ("margin_fits", "abs(profit) < abs(sales) * 100000", ["profit"]),
    ]
    return rules


def _all_pass(lower: bool = False) -> str:
    return " AND ".join(f"COALESCE({cond}, FALSE)" for _, cond, _ in _rules(lower))


def _failed_list() -> str:
    items = []
    for name, cond, covered in _rules():
        guard = "".join(f" AND {c} IS NOT NULL" for c in covered)
        items.append(f"CASE WHEN NOT COALESCE({cond}, FALSE){guard} THEN '{name}' END")
    return f"list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)"


def _silver_select(source: str) -> str:
    cols = []
    for n, t, _ in BUSINESS_FIELDS:
        cols.append(f"trim({n}, ' ') AS {n}" if n in _TEXT else n)
    cols += [
        f"{ratio_sql('profit', 4, 'sales', 4, 4, 9)} AS profit_margin",
        "CAST(year(order_date) AS SMALLINT) AS order_year",
        "CAST(month(order_date) AS TINYINT) AS order_month",
        "CAST(date_diff('day', order_date, ship_date) AS SMALLINT) AS shipping_delay_days",
        "profit < 0 AS is_loss_making",
    ]
    return f"SELECT {', '.join(cols)} FROM {source}"


def _dim(name: str, key: str, attrs: list[str]) -> str:
    return (f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY {_nf(attrs)}) AS BIGINT) AS {key}, "
            f"{', '.join(attrs)} FROM (SELECT DISTINCT {', '.join(attrs)} FROM silver))")


def _join_on(alias: str, attrs: list[str]) -> str:
    return " AND ".join(f"s.{a} IS NOT DISTINCT FROM {alias}.{a}" for a in attrs)


def _date_key(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


_MONTHS = ("['January','February','March','April','May','June','July','August','September',"
           "'October','November','December']")
_DAYS = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday']"

# The shared chain: typing, bronze, latest versions, silver, dimensions and fact.
CHAIN = f"""
typed_all AS (
  SELECT file_name, record_no, received_at, row_id AS raw_row_id,
    {_TYPED_SELECT},
    list_filter([{_FAILURES}], lambda x: x IS NOT NULL) AS failed_columns
  FROM order_extract
),
typed AS (SELECT * FROM typed_all WHERE len(failed_columns) = 0),
first_versions AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY {', '.join(_vk(c) for c in _COLS)}
                             ORDER BY received_at, file_name, record_no) = 1
),
bronze AS (
  SELECT CAST(row_number() OVER (ORDER BY received_at, file_name, {_nf(_COLS)}) AS BIGINT) AS bronze_id,
         {', '.join(_COLS)}, file_name AS source_file, received_at AS source_received_at
  FROM first_versions
),
latest AS (
  SELECT * FROM bronze QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY bronze_id DESC) = 1
),
silver AS ({_silver_select(f"latest WHERE {_all_pass()}")}),
{_dim("dim_customer", "customer_key", DIM_CUSTOMER_ATTRS)},
{_dim("dim_product", "product_key", DIM_PRODUCT_ATTRS)},
{_dim("dim_location", "location_key", DIM_LOCATION_ATTRS)},
dim_date AS (
  SELECT {_date_key("full_date")} AS date_key, full_date, CAST(year(full_date) AS INTEGER) AS year,
         CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(month(full_date) AS INTEGER) AS month,
         {_MONTHS}[month(full_date)] AS month_name, CAST(day(full_date) AS INTEGER) AS day,
         {_DAYS}[dayofweek(full_date) + 1] AS day_name,
         CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM (SELECT DISTINCT order_date AS full_date FROM silver)
),
fact_sales AS (
  SELECT s.row_id AS sales_key, s.order_id AS order_number, s.ship_mode, c.customer_key, p.product_key,
         l.location_key, {_date_key("s.order_date")} AS order_date_key, {_date_key("s.ship_date")} AS ship_date_key,
         s.sales, s.quantity, s.discount, s.profit, s.profit_margin, s.shipping_delay_days, s.is_loss_making
  FROM silver s
  LEFT JOIN dim_customer c ON {_join_on("c", DIM_CUSTOMER_ATTRS)}
  LEFT JOIN dim_product p ON {_join_on("p", DIM_PRODUCT_ATTRS)}
  LEFT JOIN dim_location l ON {_join_on("l", DIM_LOCATION_ATTRS)}
)
"""


def with_chain(select: str) -> str:
    return f"WITH {CHAIN.strip()}\n{select}"


M = "DECIMAL(28,4)"


def _pct(num: str, den: str, scale: int = 2, precision: int = 9, multiplier: int = 100,
         num_scale: int = 4, den_scale: int = 4) -> str:
    return ratio_sql(num, num_scale, den, den_scale, scale, precision, multiplier)


_BAND = ("CASE WHEN discount = 0 THEN '0% (No Discount)' WHEN discount <= 0.20 THEN '1-20%' "
         "WHEN discount <= 0.40 THEN '21-40%' WHEN discount <= 0.60 THEN '41-60%' ELSE '61%+' END")

TYPE_STAGING_ROWS_SQL = with_chain(
    f"SELECT file_name, record_no, received_at, {', '.join(_COLS)} FROM typed")
QUARANTINE_UNTYPABLE_ROWS_SQL = with_chain(
    "SELECT file_name, record_no, raw_row_id, failed_columns FROM typed_all WHERE len(failed_columns) > 0")
QUARANTINE_BY_COLUMN_SQL = with_chain(
    "SELECT column_name, CAST(count(*) AS BIGINT) AS failing_records, CAST(count(DISTINCT file_name) AS BIGINT) AS files "
    "FROM (SELECT file_name, unnest(failed_columns) AS column_name FROM typed_all) GROUP BY column_name")
LATEST_ROW_VERSIONS_SQL = with_chain(f"SELECT bronze_id, {', '.join(_COLS)} FROM latest")
SILVER_REJECTS_SQL = with_chain(
    f"SELECT row_id, bronze_id, {_failed_list()} AS failed_rules FROM latest WHERE NOT ({_all_pass()})")
RULE_FAILURE_SUMMARY_SQL = with_chain(f"""
, rej AS (SELECT row_id, {_failed_list()} AS failed_rules FROM latest WHERE NOT ({_all_pass()})),
names AS (SELECT unnest([{', '.join(f"'{n}'" for n, _, _ in _rules())}]) AS rule_name)
SELECT n.rule_name,
       CAST(count(r.row_id) AS BIGINT) AS failing_lines,
       CAST(count(r.row_id) FILTER (WHERE len(r.failed_rules) = 1) AS BIGINT) AS sole_failures
FROM names n LEFT JOIN rej r ON list_contains(r.failed_rules, n.rule_name)
GROUP BY n.rule_name""")
SILVER_AS_OF_COLUMNS = [*_COLS, "profit_margin", "order_year", "order_month", "shipping_delay_days",
                        "is_loss_making"]
CLUSTER_SILVER_LAYOUT_SQL = with_chain(f"SELECT {', '.join(SILVER_AS_OF_COLUMNS)} FROM silver")
DIM_CUSTOMER_SQL = with_chain("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_chain("SELECT * FROM dim_product")
DIM_LOCATION_SQL = with_chain("SELECT * FROM dim_location")
DIM_DATE_SQL = with_chain("SELECT * FROM dim_date")
FACT_SALES_SQL = with_chain("SELECT * FROM fact_sales")
FACT_SALES_NATURAL_JOIN_SQL = with_chain(f"""
SELECT s.row_id AS sales_key, s.order_id AS order_number, s.ship_mode, c.customer_key, p.product_key,
       l.location_key, {_date_key("s.order_date")} AS order_date_key, {_date_key("s.ship_date")} AS ship_date_key,
       s.sales, s.quantity, s.discount, s.profit, s.profit_margin, s.shipping_delay_days, s.is_loss_making
FROM silver s
JOIN dim_customer c ON s.customer_id = c.customer_id
JOIN dim_product p ON s.product_id = p.product_id
JOIN dim_location l ON {_join_on("l", ["country", "state", "city", "postal_code"])}""")
SHIP_DATE_KEY_ORPHANS_SQL = with_chain(
    "SELECT sales_key, ship_date_key FROM fact_sales WHERE ship_date_key NOT IN (SELECT date_key FROM dim_date)")
DIMENSION_KEY_CONFLICTS_SQL = with_chain("""
SELECT 'customer' AS dimension, customer_id AS natural_key,
       CAST(count(DISTINCT (customer_name, segment)) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS lines
FROM silver GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1
UNION ALL
SELECT 'product', product_id, CAST(count(DISTINCT (category, sub_category, product_name)) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM silver GROUP BY product_id HAVING count(DISTINCT (category, sub_category, product_name)) > 1""")

_FP = "fact_sales f JOIN dim_product p USING (product_key)"
_FC = "fact_sales f JOIN dim_customer c USING (customer_key)"
_FD = "fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key"

MARGIN_BY_SUBCATEGORY_SQL = with_chain(f"""
SELECT category, sub_category, CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit,
       {_pct("sum(profit)", "sum(sales)")} AS profit_margin_pct
FROM {_FP} GROUP BY category, sub_category""")
TOP_LOSS_PRODUCTS_SQL = with_chain(f"""
SELECT product_id, product_name, category, CAST(sum(profit) AS {M}) AS total_profit,
       CAST(sum(sales) AS {M}) AS total_sales, CAST(count(*) AS BIGINT) AS orders_count
FROM {_FP} GROUP BY product_id, product_name, category HAVING sum(profit) < 0
ORDER BY total_profit, product_id, product_name, category LIMIT 10""")
TOP_PROFIT_PRODUCTS_SQL = with_chain(f"""
SELECT product_id, product_name, category, CAST(sum(profit) AS {M}) AS total_profit,
       CAST(sum(sales) AS {M}) AS total_sales
FROM {_FP} GROUP BY product_id, product_name, category
ORDER BY total_profit DESC, product_id, product_name, category LIMIT 10""")
MARGIN_BY_DISCOUNT_BAND_SQL = with_chain(f"""
SELECT {_BAND} AS discount_band, CAST(count(*) AS BIGINT) AS line_items,
       {_pct("sum(profit_margin)", "count(profit_margin)", den_scale=0)} AS avg_profit_margin_pct,
       CAST(sum(profit) AS {M}) AS total_profit
FROM fact_sales GROUP BY 1""")
DISCOUNT_BAND_BY_CATEGORY_SQL = with_chain(f"""
SELECT category, {_BAND} AS discount_band, CAST(count(*) AS BIGINT) AS line_items,
       CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit,
       {_pct("sum(profit_margin)", "count(profit_margin)", den_scale=0)} AS avg_profit_margin_pct
FROM {_FP} GROUP BY 1, 2""")
PROFIT_BY_SHIP_MODE_SQL = with_chain(f"""
SELECT ship_mode, CAST(count(*) AS BIGINT) AS line_items, CAST(sum(sales) AS {M}) AS total_sales,
       CAST(sum(profit) AS {M}) AS total_profit,
       CAST(CAST(trunc(sum(shipping_delay_days)::HUGEINT / count(shipping_delay_days)::HUGEINT) AS BIGINT) AS DECIMAL(9,2))
         AS avg_shipping_delay_days
FROM fact_sales GROUP BY ship_mode""")
PROFIT_BY_SHIP_MODE_EXACT_MEAN_SQL = with_chain(f"""
SELECT ship_mode, CAST(count(*) AS BIGINT) AS line_items, CAST(sum(sales) AS {M}) AS total_sales,
       CAST(sum(profit) AS {M}) AS total_profit,
       {_pct("sum(shipping_delay_days)", "count(shipping_delay_days)", multiplier=1, num_scale=0, den_scale=0)}
         AS avg_shipping_delay_days
FROM fact_sales GROUP BY ship_mode""")
SHIPPING_DELAY_DISTRIBUTION_SQL = with_chain(f"""
SELECT ship_mode, shipping_delay_days, CAST(count(*) AS BIGINT) AS line_items, CAST(sum(sales) AS {M}) AS total_sales
FROM fact_sales GROUP BY 1, 2""")
TOP_CUSTOMERS_BY_SALES_SQL = with_chain(f"""
SELECT customer_id, customer_name, segment, CAST(sum(sales) AS {M}) AS total_sales,
       CAST(sum(profit) AS {M}) AS total_profit, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders
FROM {_FC} GROUP BY 1, 2, 3 ORDER BY total_sales DESC, customer_id, customer_name, segment LIMIT 10""")
SEGMENT_CONTRIBUTION_SQL = with_chain(f"""
, seg AS (SELECT segment, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
                 CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit
          FROM {_FC} GROUP BY segment)
SELECT segment, customer_count, total_sales, total_profit,
       {_pct("total_sales", "(SELECT sum(total_sales) FROM seg)")} AS pct_of_total_sales FROM seg""")
REPEAT_VS_ONE_TIME_SQL = with_chain(f"""
SELECT CASE WHEN orders = 1 THEN 'One-Time Customer' ELSE 'Repeat Customer' END AS customer_type,
       CAST(count(*) AS BIGINT) AS customer_count, CAST(sum(s) AS {M}) AS total_sales
FROM (SELECT customer_id, count(DISTINCT order_number) AS orders, sum(sales) AS s FROM {_FC} GROUP BY customer_id)
GROUP BY 1""")
ORDER_VALUE_BY_SEGMENT_SQL = with_chain(f"""
SELECT segment, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders, CAST(sum(sales) AS {M}) AS total_sales,
       {_pct("sum(sales)", "count(DISTINCT order_number)", precision=18, multiplier=1, den_scale=0)} AS avg_order_value
FROM {_FC} GROUP BY segment""")
CUSTOMER_VALUE_QUARTILES_SQL = with_chain(f"""
SELECT customer_id, customer_name, segment, CAST(sum(sales) AS {M}) AS lifetime_sales,
       CAST(sum(profit) AS {M}) AS lifetime_profit,
       CAST(ntile(4) OVER (ORDER BY sum(sales) DESC, customer_id, customer_name, segment) AS INTEGER) AS value_quartile
FROM {_FC} GROUP BY 1, 2, 3""")
TOP_CUSTOMERS_BY_PROFIT_SQL = with_chain(f"""
SELECT customer_name, segment, CAST(sum(profit) AS {M}) AS total_profit
FROM {_FC} GROUP BY 1, 2 ORDER BY total_profit DESC, customer_name, segment LIMIT 10""")
CUSTOMER_LIFETIME_SUMMARY_SQL = with_chain(f"""
SELECT customer_id, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales) AS {M}) AS lifetime_sales, CAST(sum(profit) AS {M}) AS lifetime_profit,
       min(order_date_key) AS first_order_date_key, max(order_date_key) AS last_order_date_key
FROM {_FC} GROUP BY customer_id""")
MONTHLY_TREND_SQL = with_chain(f"""
SELECT year, month, month_name, CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit
FROM {_FD} GROUP BY 1, 2, 3""")
MONTHLY_SALES_SQL = with_chain(f"""
SELECT year, month, month_name, CAST(sum(sales) AS {M}) AS total_sales FROM {_FD} GROUP BY 1, 2, 3""")
YOY_GROWTH_SQL = with_chain(f"""
, y AS (SELECT year, CAST(sum(sales) AS {M}) AS total_sales FROM {_FD} GROUP BY year),
g AS (SELECT year, total_sales, lag(total_sales) OVER (ORDER BY year) AS prior_year_sales FROM y)
SELECT year, total_sales, prior_year_sales,
       {_pct("total_sales - prior_year_sales", "prior_year_sales")} AS yoy_growth_pct FROM g""")
YOY_GROWTH_BY_CATEGORY_SQL = with_chain(f"""
, y AS (SELECT category, year, CAST(sum(sales) AS {M}) AS total_sales
        FROM {_FD} JOIN dim_product p USING (product_key) GROUP BY 1, 2),
g AS (SELECT category, year, total_sales,
             lag(total_sales) OVER (PARTITION BY category ORDER BY year) AS prior_year_sales FROM y)
SELECT category, year, total_sales, prior_year_sales,
       {_pct("total_sales - prior_year_sales", "prior_year_sales")} AS yoy_growth_pct FROM g""")
SEASONALITY_SQL = with_chain(f"""
, ym AS (SELECT year, month, month_name, sum(sales) AS t FROM {_FD} GROUP BY 1, 2, 3)
SELECT month, month_name,
       {_pct("sum(t)", "count(*)", scale=6, precision=38, multiplier=1, den_scale=0)} AS avg_monthly_sales_across_years
FROM ym GROUP BY month, month_name""")
SHIP_MODE_BY_YEAR_SQL = with_chain(f"""
SELECT year, ship_mode, CAST(sum(sales) AS {M}) AS total_sales, CAST(count(*) AS BIGINT) AS line_items
FROM {_FD} GROUP BY 1, 2""")
CATEGORY_BY_YEAR_SQL = with_chain(f"""
SELECT year, category, CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit
FROM {_FD} JOIN dim_product p USING (product_key) GROUP BY 1, 2""")
QUARTERLY_SALES_BY_CATEGORY_SQL = with_chain(f"""
SELECT year, quarter, category, CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit,
       CAST(count(*) AS BIGINT) AS line_items
FROM {_FD} JOIN dim_product p USING (product_key) GROUP BY 1, 2, 3""")
SALES_BY_CATEGORY_SQL = with_chain(f"""
SELECT category, CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit
FROM {_FP} GROUP BY category""")
LOSS_SHARE_SQL = with_chain(f"""
SELECT {_pct("count(*) FILTER (WHERE is_loss_making)", "count(*)", scale=11, precision=38, multiplier=1,
             num_scale=0, den_scale=0)} AS loss_ratio,
       CASE WHEN count(*) > 0 THEN CAST(COALESCE(sum(profit) FILTER (WHERE is_loss_making), 0) AS {M}) END AS total_loss
FROM fact_sales""")
LOSS_SHARE_BY_CATEGORY_SQL = with_chain(f"""
SELECT category, CAST(count(*) AS BIGINT) AS line_items,
       CAST(count(*) FILTER (WHERE is_loss_making) AS BIGINT) AS loss_lines,
       {_pct("count(*) FILTER (WHERE is_loss_making)", "count(*)", scale=11, precision=38, multiplier=1,
             num_scale=0, den_scale=0)} AS loss_ratio,
       CAST(COALESCE(sum(profit) FILTER (WHERE is_loss_making), 0) AS {M}) AS total_loss
FROM {_FP} GROUP BY category""")
SALES_BY_REGION_STATE_SQL = with_chain(f"""
SELECT region, state, CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit,
       CAST(count(*) AS BIGINT) AS line_items, CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
       {_pct("sum(profit)", "sum(sales)")} AS profit_margin_pct
FROM fact_sales f JOIN dim_location l USING (location_key) GROUP BY region, state""")
ORDER_SUMMARY_SQL = with_chain(f"""
SELECT order_number, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit,
       min(order_date_key) AS order_date_key, CAST(count(*) FILTER (WHERE is_loss_making) AS BIGINT) AS loss_lines
FROM fact_sales GROUP BY order_number""")
PRODUCT_PROFITABILITY_SQL = with_chain(f"""
SELECT product_id, category, sub_category, product_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales) AS {M}) AS total_sales,
       CAST(sum(profit) AS {M}) AS total_profit, sum(profit) < 0 AS is_net_loss
FROM {_FP} GROUP BY 1, 2, 3, 4""")
DAILY_SALES_SQL = with_chain(f"""
SELECT date_key, full_date, day_name, is_weekend, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit
FROM {_FD} GROUP BY 1, 2, 3, 4""")
WEEKDAY_SALES_SQL = with_chain(f"""
SELECT day_name, is_weekend, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales) AS {M}) AS total_sales, CAST(sum(profit) AS {M}) AS total_profit
FROM {_FD} GROUP BY 1, 2""")

# --- history, audit and replay ------------------------------------------------------

_SILVER_STATE = [*_COLS, "profit_margin", "order_year", "order_month", "shipping_delay_days", "is_loss_making"]


def _moment_us(numerator: int, denominator: int) -> str:
    """Microseconds since the epoch at a fraction of the feed's arrival span, rounded down."""
    return (f"(SELECT epoch_us(min(received_at)) + (epoch_us(max(received_at)) - epoch_us(min(received_at)))"
            f" * {numerator} // {denominator} FROM order_extract)")


def _silver_as_of_cte(name: str, moment_us: str) -> str:
    latest = (f"(SELECT * FROM bronze WHERE epoch_us(source_received_at) <= {moment_us} "
              f"QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY bronze_id DESC) = 1)")
    return f"{name} AS ({_silver_select(f'{latest} WHERE {_all_pass()}')})"


ROW_VERSION_TIMELINE_SQL = with_chain("""
SELECT row_id, bronze_id, CAST(row_number() OVER w AS INTEGER) AS version_no, source_file AS file_name,
       source_received_at AS valid_from, lead(source_received_at) OVER w AS valid_to,
       lead(bronze_id) OVER w IS NULL AS is_current
FROM bronze WINDOW w AS (PARTITION BY row_id ORDER BY bronze_id)""")


def _changed(a: str, b: str, cols: list[str], trim: bool) -> str:
    def side(alias: str, c: str) -> str:
        return f"rtrim({alias}.{c}, ' ')" if trim and c in _TEXT else f"{alias}.{c}"
    items = ", ".join(f"CASE WHEN {side(a, c)} IS DISTINCT FROM {side(b, c)} THEN '{c}' END" for c in cols)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


MEASURE_CORRECTIONS_SQL = with_chain(f"""
, v AS (SELECT *, lag(bronze_id) OVER (PARTITION BY row_id ORDER BY bronze_id) AS prev_id FROM bronze)
SELECT c.row_id, c.bronze_id, c.prev_id AS previous_bronze_id, {_changed("c", "p", _COLS, True)} AS changed_columns,
       CAST(c.sales - p.sales AS DECIMAL(19,4)) AS sales_change, CAST(c.quantity - p.quantity AS INTEGER) AS quantity_change,
       CAST(c.profit - p.profit AS DECIMAL(19,4)) AS profit_change
FROM v c JOIN bronze p ON p.bronze_id = c.prev_id""")

LATE_ARRIVALS_SQL = with_chain("""
, f AS (SELECT row_id, min(source_received_at) AS first_received_at FROM bronze GROUP BY row_id)
SELECT * FROM (
  SELECT s.row_id, s.order_date, f.first_received_at,
         CAST(date_diff('day', s.order_date, CAST(timezone('UTC', f.first_received_at) AS DATE)) AS INTEGER) AS lag_days
  FROM silver s JOIN f USING (row_id)) WHERE lag_days > 28""")

FILE_ARRIVAL_CHECK_SQL = """
SELECT file_name, feed_code, extract_date, received_at,
       CAST(date_diff('day', extract_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS days_late,
       EXISTS (SELECT 1 FROM extract_manifest o WHERE o.feed_code = m.feed_code AND o.extract_date > m.extract_date
               AND o.received_at < m.received_at) AS out_of_order
FROM extract_manifest m"""


def _accepted(lower: bool) -> str:
    def dom(values: str) -> str:
        return (f"lower(rtrim(raw_value, ' ')) IN {values.lower()}" if lower else f"rtrim(raw_value, ' ') IN {values}")
    return (f"COALESCE(CASE column_name WHEN 'ship_mode' THEN {dom(_SHIP)} WHEN 'segment' THEN {dom(_SEG)} "
            f"WHEN 'category' THEN {dom(_CAT)} END, FALSE)")


DOMAIN_VALUE_PROFILE_SQL = f"""
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS records, {_accepted(False)} AS accepted,
       {_accepted(True)} AS accepted_ignoring_case
FROM (SELECT 'ship_mode' AS column_name, ship_mode AS raw_value FROM order_extract
      UNION ALL SELECT 'segment', segment FROM order_extract
      UNION ALL SELECT 'category', category FROM order_extract)
GROUP BY column_name, raw_value"""

LAYER_RECONCILIATION_SQL = with_chain(f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM order_extract) AS staged_records,
       (SELECT CAST(count(*) AS BIGINT) FROM typed_all WHERE len(failed_columns) > 0) AS quarantined_records,
       (SELECT CAST(count(*) AS BIGINT) FROM bronze) AS bronze_rows,
       (SELECT CAST(count(DISTINCT row_id) AS BIGINT) FROM bronze) AS bronze_row_ids,
       (SELECT CAST(count(*) AS BIGINT) FROM silver) AS silver_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM latest WHERE NOT ({_all_pass()})) AS rejected_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_sales) AS fact_rows,
       (SELECT CAST(sum(sales) AS {M}) FROM silver) AS silver_sales,
       (SELECT CAST(sum(sales) AS {M}) FROM fact_sales) AS fact_sales_total""")

_VK = ", ".join(_vk(c) for c in _COLS)
BATCH_LOAD_SUMMARY_SQL = with_chain(f"""
, files AS (SELECT file_name, min(received_at) AS received_at, count(*) AS records,
                   count(*) FILTER (WHERE len(failed_columns) > 0) AS quarantined
            FROM typed_all GROUP BY file_name),
r AS (SELECT file_name, row_id,
             first_value(file_name) OVER (PARTITION BY {_VK} ORDER BY received_at, file_name, record_no) AS first_file,
             row_number() OVER (PARTITION BY {_VK}, file_name ORDER BY record_no) AS rn,
             first_value(file_name) OVER (PARTITION BY row_id ORDER BY received_at, file_name, record_no) AS line_first
      FROM typed),
c AS (SELECT file_name,
             count(*) FILTER (WHERE first_file <> file_name) AS already_stored,
             count(*) FILTER (WHERE first_file = file_name AND rn = 1) AS appended,
             count(*) FILTER (WHERE first_file = file_name AND rn > 1) AS in_file_repeats,
             count(DISTINCT row_id) FILTER (WHERE first_file = file_name AND rn = 1 AND line_first = file_name) AS new_row_ids,
             count(DISTINCT row_id) FILTER (WHERE first_file = file_name AND rn = 1 AND line_first <> file_name)
               AS changed_row_ids
      FROM r GROUP BY file_name)
SELECT f.file_name, f.received_at, CAST(f.records AS BIGINT) AS records, CAST(f.quarantined AS BIGINT) AS quarantined,
       CAST(COALESCE(c.already_stored, 0) AS BIGINT) AS already_stored, CAST(COALESCE(c.appended, 0) AS BIGINT) AS appended,
       CAST(COALESCE(c.in_file_repeats, 0) AS BIGINT) AS in_file_repeats,
       CAST(COALESCE(c.new_row_ids, 0) AS BIGINT) AS new_row_ids,
       CAST(COALESCE(c.changed_row_ids, 0) AS BIGINT) AS changed_row_ids
FROM files f LEFT JOIN c USING (file_name)""")

_EFFECTIVE = f"""
eff AS (
  SELECT *, {_all_pass()} AS valid FROM bronze
  QUALIFY row_number() OVER (PARTITION BY row_id, source_file ORDER BY bronze_id DESC) = 1
),
eff_prev AS (
  SELECT *, lag(valid) OVER w AS prev_valid, lag(sales) OVER w AS prev_sales, lag(profit) OVER w AS prev_profit
  FROM eff WINDOW w AS (PARTITION BY row_id ORDER BY source_received_at, source_file)
)"""

SILVER_GROWTH_BY_FILE_SQL = with_chain(f"""
, {_EFFECTIVE.strip()},
deltas AS (
  SELECT source_file AS file_name,
         sum(CASE WHEN valid THEN 1 ELSE 0 END - CASE WHEN COALESCE(prev_valid, FALSE) THEN 1 ELSE 0 END) AS d_rows,
         sum(CASE WHEN valid THEN sales ELSE 0 END - CASE WHEN COALESCE(prev_valid, FALSE) THEN prev_sales ELSE 0 END) AS d_sales,
         sum(CASE WHEN valid THEN profit ELSE 0 END - CASE WHEN COALESCE(prev_valid, FALSE) THEN prev_profit ELSE 0 END) AS d_profit
  FROM eff_prev GROUP BY source_file),
files AS (SELECT file_name, min(received_at) AS received_at FROM order_extract GROUP BY file_name),
run AS (
  SELECT f.file_name, f.received_at,
         sum(COALESCE(d.d_rows, 0)) OVER w AS rows_now, sum(COALESCE(d.d_sales, 0)) OVER w AS sales_now,
         sum(COALESCE(d.d_profit, 0)) OVER w AS profit_now
  FROM files f LEFT JOIN deltas d USING (file_name)
  WINDOW w AS (ORDER BY f.received_at, f.file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT file_name, received_at, CAST(rows_now AS BIGINT) AS silver_rows,
       CASE WHEN rows_now > 0 THEN CAST(sales_now AS {M}) END AS total_sales,
       CASE WHEN rows_now > 0 THEN CAST(profit_now AS {M}) END AS total_profit
FROM run""")

MATERIALIZE_GOLD_STABLE_KEYS_SQL = with_chain(f"""
, {_EFFECTIVE.strip()},
members AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
         trim(segment, ' ') AS segment, source_received_at, source_file
  FROM eff WHERE valid
  QUALIFY row_number() OVER (PARTITION BY trim(customer_id, ' '), trim(customer_name, ' '), trim(segment, ' ')
                             ORDER BY source_received_at, source_file) = 1)
SELECT CAST(row_number() OVER (ORDER BY source_received_at, source_file, customer_id, customer_name, segment) AS BIGINT)
         AS customer_key, customer_id, customer_name, segment, source_file AS first_file
FROM members""")

BRONZE_NEW_VERSIONS_FOR_BATCH_SQL = with_chain(f"""
, target AS (SELECT file_name, received_at FROM order_extract ORDER BY received_at DESC, file_name DESC LIMIT 1),
mine AS (SELECT t.* FROM typed t JOIN target USING (file_name)
         QUALIFY row_number() OVER (PARTITION BY {_VK} ORDER BY record_no) = 1),
earlier AS (SELECT t.* FROM typed t, target g
            WHERE t.received_at < g.received_at OR (t.received_at = g.received_at AND t.file_name < g.file_name))
SELECT {', '.join(_COLS)} FROM mine m
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE {' AND '.join(f"{_vk('e.' + c) if c in _TEXT else 'e.' + c} IS NOT DISTINCT FROM {_vk('m.' + c) if c in _TEXT else 'm.' + c}" for c in _COLS)})""")

SILVER_AS_OF_SQL = with_chain(f"""
, {_silver_as_of_cte("as_of", _moment_us(1, 2))}
SELECT {', '.join(_SILVER_STATE)} FROM as_of""")

_STATE_REST = [c for c in _SILVER_STATE if c != "row_id"]
SILVER_CHANGE_FEED_SQL = with_chain(f"""
, {_silver_as_of_cte("t1", _moment_us(1, 2))},
{_silver_as_of_cte("t2", _moment_us(3, 4))},
both_sides AS (
  SELECT COALESCE(a.row_id, b.row_id) AS row_id,
         CASE WHEN a.row_id IS NULL THEN 'insert' WHEN b.row_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
         CASE WHEN a.row_id IS NOT NULL AND b.row_id IS NOT NULL THEN {_changed("a", "b", _STATE_REST, False)}
              ELSE CAST([] AS VARCHAR[]) END AS changed_columns
  FROM t1 a FULL OUTER JOIN t2 b ON a.row_id = b.row_id)
SELECT * FROM both_sides WHERE change_type <> 'update' OR len(changed_columns) > 0""")

_CONSTRAINTS = (
    [("unique_row_id", None)]
    + [(f"not_null_{c}", f"{c} IS NULL") for c in _COLS if c != "postal_code"]
    + [("check_ship_date", "ship_date < order_date"), ("check_ship_mode", f"ship_mode NOT IN {_SHIP}"),
       ("check_segment", f"segment NOT IN {_SEG}"), ("check_category", f"category NOT IN {_CAT}"),
       ("check_quantity", "NOT (quantity > 0)"), ("check_sales", "NOT (sales > 0)"),
       ("check_discount", "NOT (discount BETWEEN 0 AND 1)")]
)
SILVER_CONSTRAINT_CHECK_SQL = with_chain(
    ", dup AS (SELECT row_id, count(*) AS n FROM silver GROUP BY row_id)\n" + "\nUNION ALL\n".join(
        "SELECT 'unique_row_id' AS constraint_name, CAST(COALESCE(sum(n) FILTER (WHERE row_id IS NULL OR n > 1), 0) "
        "AS BIGINT) AS violations FROM dup" if cond is None else
        f"SELECT '{name}', CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) FROM silver"
        for name, cond in _CONSTRAINTS))

MANIFEST_RECONCILIATION_SQL = """
WITH l AS (SELECT file_name, line_no, line, length(line) - length(replace(line, '"', '')) AS q FROM raw_csv_lines),
o AS (SELECT *, COALESCE(sum(q) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS open
      FROM l),
csv AS (SELECT file_name, count(*) FILTER (WHERE NOT open AND line_no > 1 AND line <> '') AS n FROM o GROUP BY file_name),
ext AS (SELECT file_name, count(*) AS n FROM order_extract GROUP BY file_name),
all_files AS (SELECT file_name FROM extract_manifest UNION SELECT file_name FROM ext UNION SELECT file_name FROM csv)
SELECT a.file_name, m.file_name IS NOT NULL AS in_manifest, CAST(m.declared_rows AS BIGINT) AS declared_rows,
       CAST(COALESCE(e.n, 0) + COALESCE(c.n, 0) AS BIGINT) AS landed_records,
       CASE WHEN m.file_name IS NULL THEN 'unlisted' WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows = COALESCE(e.n, 0) + COALESCE(c.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM all_files a LEFT JOIN extract_manifest m USING (file_name) LEFT JOIN ext e USING (file_name)
     LEFT JOIN csv c USING (file_name)"""

CUSTOMER_ATTRIBUTE_HISTORY_SQL = with_chain("""
SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment,
       CAST(count(*) AS BIGINT) AS versions,
       arg_min(source_file, (source_received_at, source_file)) AS first_file, min(source_received_at) AS first_received_at,
       arg_max(source_file, (source_received_at, source_file)) AS last_file, max(source_received_at) AS last_received_at
FROM bronze WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3""")

SILVER_QUALITY_TREND_SQL = with_chain(f"""
, lw AS (SELECT l.row_id, CAST(timezone('UTC', b.source_received_at) AS DATE) AS d FROM latest l
         JOIN bronze b USING (bronze_id)),
wk AS (SELECT row_id, d - CAST((dayofweek(d) + 6) % 7 AS INTEGER) AS arrival_week FROM lw),
rej AS (SELECT row_id, {_failed_list()} AS failed_rules FROM latest WHERE NOT ({_all_pass()})),
j AS (SELECT wk.arrival_week, wk.row_id, rej.failed_rules FROM wk LEFT JOIN rej USING (row_id)),
per_week AS (SELECT arrival_week, count(*) AS lines, count(failed_rules) AS rejected FROM j GROUP BY arrival_week),
rules AS (SELECT arrival_week, rule_name, count(*) AS n FROM (SELECT arrival_week, unnest(failed_rules) AS rule_name FROM j)
          GROUP BY 1, 2),
top AS (SELECT arrival_week, rule_name FROM rules
        QUALIFY row_number() OVER (PARTITION BY arrival_week ORDER BY n DESC, rule_name) = 1)
SELECT p.arrival_week, CAST(p.lines AS BIGINT) AS lines, CAST(p.rejected AS BIGINT) AS rejected_lines,
       {ratio_sql("p.rejected", 0, "p.lines", 0, 4, 9)} AS rejected_share, t.rule_name AS top_rule
FROM per_week p LEFT JOIN top t USING (arrival_week)""")


def _stable_keys_sql(key: str, attrs: list[str]) -> str:
    trimmed = ", ".join(f"trim({a}, ' ') AS {a}" if a in _TEXT else a for a in attrs)
    part = ", ".join(f"trim({a}, ' ')" if a in _TEXT else a for a in attrs)
    return with_chain(f"""
, {_EFFECTIVE.strip()},
members AS (
  SELECT {trimmed}, source_received_at, source_file FROM eff WHERE valid
  QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY source_received_at, source_file) = 1)
SELECT CAST(row_number() OVER (ORDER BY source_received_at, source_file, {_nf(attrs)}) AS BIGINT) AS {key},
       {", ".join(attrs)}, source_file AS first_file
FROM members""")


STABLE_PRODUCT_KEYS_SQL = _stable_keys_sql("product_key", DIM_PRODUCT_ATTRS)
STABLE_LOCATION_KEYS_SQL = _stable_keys_sql("location_key", DIM_LOCATION_ATTRS)
