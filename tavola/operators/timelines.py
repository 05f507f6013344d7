"""What happens around orders over time: the status behind a review, series of orders,
waits for the next one, open orders in the kitchen, and hours unlike others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.text import is_blank, label_key
from tavola.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_hour

SESSION_GAP_HOURS = 24
CLOSING = ("delivered", "cancelled", "refunded")


def closing_times(changes: DataFrame) -> DataFrame:
    """``order_id`` and ``closed_at``: when each order was first delivered, cancelled or refunded."""
    closing = changes.where(label_key(F.col("new_status")).isin(*CLOSING) & F.col("changed_at").isNotNull())
    return closing.groupBy("order_id").agg(F.min("changed_at").alias("closed_at"))


def review_order_status(reviews: DataFrame, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Each review with the status its order had when it was written.

    Reviews and changes of an order are put in one line by time, where a review takes the
    last change before it, so neither side is joined with all rows of the other."""
    shown = ["review_id", "order_id", "rating", "review_timestamp"]
    timed = F.col("review_timestamp").isNotNull() & (F.col("order_id") != "")
    asked = reviews.where(timed).select(*shown, F.col("review_timestamp").alias("at"), F.lit(1).alias("kind"))
    sound = changes.where(F.col("changed_at").isNotNull() & ~is_blank(F.col("new_status")))
    change = F.struct(label_key(F.col("new_status")).alias("status"), F.col("changed_at").alias("since"))
    moves = sound.select("order_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), "change_id", change.alias("change"))
    placed = lines.where(F.col("order_timestamp").isNotNull()).groupBy("order_id").agg(F.min("order_timestamp").alias("placed_at"))
    # Placing an order sorts before all else, so every review finds it.
    placed = placed.select("order_id", F.lit(-1).alias("kind"), "placed_at")
    rows = asked.unionByName(moves, allowMissingColumns=True).unionByName(placed, allowMissingColumns=True)
    before = Window.partitionBy("order_id").orderBy(F.col("at").asc_nulls_first(), "kind", "change_id")
    last = rows.select(
        *shown,
        "kind",
        F.last("change", ignorenulls=True).over(before).alias("change"),
        F.last("placed_at", ignorenulls=True).over(before).alias("placed_at"),
    ).where("kind = 1")
    only_placed = F.col("change").isNull() & (F.col("placed_at") <= F.col("review_timestamp"))
    found = last.select(
        *shown,
        F.when(only_placed, "placed").otherwise(F.col("change.status")).alias("status_at_review"),
        F.when(only_placed, F.col("placed_at")).otherwise(F.col("change.since")).alias("status_since"),
    )
    unknown = reviews.where(~F.coalesce(timed, F.lit(False))).select(
        *shown, F.lit(None).cast("string").alias("status_at_review"), F.lit(None).cast("timestamp").alias("status_since")
    )
    return found.unionByName(unknown)


def _customer_orders(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull() & (F.col("order_id") != ""))


def customer_ordering_sessions(lines: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Series of a customer's orders, each less than ``gap_hours`` after the one before."""
    parts = _customer_orders(lines).groupBy("customer_id", "order_id", "restaurant_id").agg(F.min("order_timestamp").alias("at"), F.sum("subtotal").alias("spend"))
    orders = parts.withColumn("at", F.min("at").over(Window.partitionBy("customer_id", "order_id")))
    in_time = Window.partitionBy("customer_id").orderBy("at", "order_id", "restaurant_id")
    gap = F.unix_micros("at") - F.unix_micros(F.lag("at").over(in_time))
    starts = orders.withColumn("starts", F.coalesce(gap >= gap_hours * MICROS_PER_HOUR, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(in_time))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("at").alias("session_start"),
        F.max("at").alias("session_end"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.sum("spend").alias("total_spend"),
    ).drop("session")


def days_to_next_order(lines: DataFrame) -> DataFrame:
    """How many customers order again after how many days, and the share of orders that no
    other has followed by then (Kaplan and Meier, 1958).

    Waits that are still open count as long as they have lasted. The last steps run over one
    row for each number of days."""
    orders = _customer_orders(lines).groupBy("customer_id", "order_id").agg(F.min("order_timestamp").alias("at"))
    following = F.lead("at").over(Window.partitionBy("customer_id").orderBy("at", "order_id"))
    waits = orders.withColumn("next_at", following)
    # The newest line of an order may be later than the order's time.
    newest = _customer_orders(lines).agg(F.max("order_timestamp").alias("newest"))
    until = F.unix_micros(F.coalesce("next_at", "newest")) - F.unix_micros("at")
    lengths = waits.crossJoin(F.broadcast(newest)).select(F.floor(until / MICROS_PER_DAY).cast("int").alias("days"), F.col("next_at").isNotNull().alias("ended"))
    counts = lengths.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("ordered"))
    later, so_far = Window.orderBy(F.desc("days")), Window.orderBy("days")
    waiting = counts.withColumn("waiting", F.sum("waits").over(later))
    share = F.product(1 - F.col("ordered") / F.col("waiting")).over(so_far)
    return waiting.select("days", "waiting", "ordered", share.alias("share_still_waiting")).where("ordered > 0")


def kitchen_load_by_restaurant(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The most orders that each restaurant had open at one instant, and when first.

    Open orders are summed up to each day and then inside each day, so no task walks
    through all orders of a busy restaurant."""
    opened = (
        lines.where(F.col("restaurant_id").isNotNull() & (F.col("order_id") != ""))
        .groupBy("restaurant_id", "order_id")
        .agg(F.min("order_timestamp").alias("opened_at"))
    )
    spans = opened.join(closing_times(changes), "order_id").where(F.col("closed_at") > F.col("opened_at"))
    moves = F.array(F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("change")))
    # An order that closes isn't open any more at that instant.
    steps = spans.select("restaurant_id", F.inline(moves)).groupBy("restaurant_id", utc_date(F.col("at")).alias("day"), "at")
    steps = steps.agg(F.sum("change").alias("change"), F.sum(F.greatest("change", F.lit(0))).alias("orders"))
    days = steps.groupBy("restaurant_id", "day").agg(F.sum("change").alias("day_change"))
    earlier = Window.partitionBy("restaurant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("restaurant_id", "day", F.coalesce(F.sum("day_change").over(earlier), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("restaurant_id", "day").orderBy("at")
    load = steps.withColumn("load", F.sum("change").over(in_day)).join(days, ["restaurant_id", "day"]).withColumn("open", F.col("before") + F.col("load"))
    first = F.min(F.struct((-F.col("open")).alias("less"), "at"))
    found = load.groupBy("restaurant_id").agg(F.sum("orders").alias("orders"), first.alias("peak"))
    return found.select("restaurant_id", "orders", (-F.col("peak.less")).alias("peak_open_orders"), F.col("peak.at").alias("peak_at"))


def _median(values: Column) -> Column:
    """Median of a short array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda k: F.element_at(ordered, k.cast("int"))
    return (at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2


def unusual_hours_per_restaurant(lines: DataFrame, times: int = 3) -> DataFrame:
    """Hours in which a restaurant had far more or fewer orders than it usually has at that
    weekday and hour, measured by the median and the median deviation from it.

    A restaurant has one array for each weekday and hour, with a number for each week."""
    known = lines.where(F.col("restaurant_id").isNotNull() & F.col("order_timestamp").isNotNull())
    known = known.select("restaurant_id", "order_id", utc_date(F.col("order_timestamp")).alias("day"), utc_hour(F.col("order_timestamp")).alias("hour"))
    counts = known.groupBy("restaurant_id", "day", "hour").agg(F.count_distinct("order_id").alias("orders"))
    spans = counts.groupBy("restaurant_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # One row that holds every date with orders.
    dates = counts.select("day").distinct().agg(F.array_sort(F.collect_list("day")).alias("dates"))
    own = F.filter("dates", lambda d: (d >= F.col("first")) & (d <= F.col("last")))
    weekdays = spans.crossJoin(F.broadcast(dates)).select("restaurant_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"), own.alias("dates"))
    weekdays = weekdays.select("restaurant_id", "weekday", F.filter("dates", lambda d: F.weekday(d) == F.col("weekday")).alias("dates")).where("size(dates) > 0")
    hours = weekdays.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    sold = counts.groupBy("restaurant_id", F.weekday("day").alias("weekday"), "hour").agg(F.map_from_entries(F.collect_list(F.struct("day", "orders"))).alias("sold"))
    orders = F.transform("dates", lambda d: F.coalesce(F.try_element_at("sold", d), F.lit(0)))
    weeks = hours.join(sold, ["restaurant_id", "weekday", "hour"], "left").withColumn("orders", orders).withColumn("usual_orders", _median(F.col("orders")))
    off = lambda x: F.abs(x - F.col("usual_orders"))
    weeks = weeks.withColumn("usual_deviation", _median(F.transform("orders", off)))
    rows = weeks.select("restaurant_id", "hour", "usual_orders", "usual_deviation", F.inline(F.arrays_zip("dates", "orders")))
    unusual = off(F.col("orders")) > F.when(F.col("usual_deviation") < 1, 3.0).otherwise(times * F.col("usual_deviation"))
    start = F.timestamp_micros(F.unix_date("dates").cast("long") * MICROS_PER_DAY + F.col("hour") * MICROS_PER_HOUR)
    return rows.where(unusual).select("restaurant_id", start.alias("hour_start"), F.col("orders").cast("long").alias("orders"), "usual_orders", "usual_deviation")


# Reference SQL (DuckDB), each the final SELECT after the silver CTE.
_CLOSING_SQL = """,
closing AS (
    SELECT order_id, min(changed_at) AS closed_at FROM order_status_changes
    WHERE lower(trim(new_status, chr(32) || chr(9) || chr(10) || chr(13))) IN ('delivered', 'cancelled', 'refunded') GROUP BY 1
)"""

REVIEW_ORDER_STATUS_SQL = """,
moves AS (
    SELECT order_id, changed_at, change_id, lower(trim(new_status, chr(32) || chr(9) || chr(10) || chr(13))) AS status
    FROM order_status_changes WHERE changed_at IS NOT NULL AND trim(new_status, chr(32) || chr(9) || chr(10) || chr(13)) != ''
),
asked AS (SELECT row_number() OVER () AS n, * FROM reviews),
found AS (
    SELECT a.n, max({'moment': m.changed_at, 'id': m.change_id, 'status': m.status}) AS m
    FROM asked a JOIN moves m ON a.order_id = m.order_id AND m.changed_at <= a.review_timestamp AND a.order_id != '' GROUP BY 1
),
placed AS (SELECT order_id, min(order_timestamp) AS placed_at FROM silver WHERE order_id != '' GROUP BY 1)
SELECT a.review_id, a.order_id, a.rating, a.review_timestamp,
       CASE WHEN f.n IS NOT NULL THEN f.m.status WHEN placed_at <= a.review_timestamp THEN 'placed' END AS status_at_review,
       CASE WHEN f.n IS NOT NULL THEN f.m.moment WHEN placed_at <= a.review_timestamp THEN placed_at END AS status_since
FROM asked a LEFT JOIN found f ON a.n = f.n LEFT JOIN placed p ON a.order_id = p.order_id"""

_CUSTOMER_ORDERS_SQL = """,
known AS (SELECT * FROM silver WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL AND order_id != ''),
placed AS (SELECT customer_id, order_id, min(order_timestamp) AS moment FROM known GROUP BY 1, 2)"""

CUSTOMER_ORDERING_SESSIONS_SQL = _CUSTOMER_ORDERS_SQL + """,
gaps AS (
    SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment, order_id) < INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
    FROM placed
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY moment, order_id) AS session FROM gaps)
SELECT customer_id, min(n.moment) AS session_start, max(n.moment) AS session_end, count(DISTINCT order_id) AS orders,
       count(DISTINCT restaurant_id) AS restaurants, sum(subtotal) AS total_spend
FROM numbered n JOIN known USING (customer_id, order_id) GROUP BY customer_id, session"""

DAYS_TO_NEXT_ORDER_SQL = _CUSTOMER_ORDERS_SQL + """,
waits AS (
    SELECT lead(moment) OVER (PARTITION BY customer_id ORDER BY moment, order_id) AS next_at,
           epoch_us(coalesce(next_at, (SELECT max(order_timestamp) FROM known))) - epoch_us(moment) AS length
    FROM placed
),
counts AS (SELECT CAST(length // 86400000000 AS INTEGER) AS days, count(*) AS waits, count(next_at) AS ordered FROM waits GROUP BY 1),
shares AS (SELECT days, CAST(sum(waits) OVER (ORDER BY days DESC) AS BIGINT) AS waiting, ordered FROM counts)
SELECT days, waiting, ordered, product(1 - ordered / waiting) OVER (ORDER BY days) AS share_still_waiting
FROM shares QUALIFY ordered > 0"""

KITCHEN_LOAD_BY_RESTAURANT_SQL = _CLOSING_SQL + """,
spans AS (
    SELECT restaurant_id, order_id, min(order_timestamp) AS opened_at, any_value(closed_at) AS closed_at
    FROM silver JOIN closing USING (order_id) WHERE restaurant_id IS NOT NULL AND order_id != ''
    GROUP BY 1, 2 HAVING any_value(closed_at) > min(order_timestamp)
),
loads AS (
    SELECT a.restaurant_id, a.opened_at, count(*) AS load
    FROM (SELECT DISTINCT restaurant_id, opened_at FROM spans) a JOIN spans b
      ON a.restaurant_id = b.restaurant_id AND b.opened_at <= a.opened_at AND b.closed_at > a.opened_at GROUP BY 1, 2
)
SELECT restaurant_id, any_value(orders) AS orders, max(load) AS peak_open_orders, arg_min(opened_at, {'a': -load, 'b': opened_at}) AS peak_at
FROM loads JOIN (SELECT restaurant_id, count(*) AS orders FROM spans GROUP BY 1) USING (restaurant_id) GROUP BY 1"""

UNUSUAL_HOURS_PER_RESTAURANT_SQL = """,
known AS (
    SELECT restaurant_id, order_id, date_trunc('hour', timezone('UTC', order_timestamp)) AS moment
    FROM silver WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
),
dates AS (SELECT DISTINCT CAST(moment AS DATE) AS day FROM known),
spans AS (SELECT restaurant_id, min(CAST(moment AS DATE)) AS first, max(CAST(moment AS DATE)) AS last FROM known GROUP BY 1),
grid AS (
    SELECT restaurant_id, day + to_hours(CAST(h AS INTEGER)) AS moment
    FROM spans JOIN dates ON day BETWEEN first AND last CROSS JOIN range(24) t(h)
),
counts AS (
    SELECT g.restaurant_id, g.moment, count(DISTINCT order_id) AS orders
    FROM grid g LEFT JOIN known k ON g.restaurant_id = k.restaurant_id AND g.moment = k.moment GROUP BY 1, 2
),
usual AS (SELECT *, median(orders) OVER w AS usual_orders FROM counts WINDOW w AS (PARTITION BY restaurant_id, dayofweek(moment), hour(moment))),
spread AS (
    SELECT *, median(abs(orders - usual_orders)) OVER (PARTITION BY restaurant_id, dayofweek(moment), hour(moment)) AS usual_deviation FROM usual
)
SELECT restaurant_id, timezone('UTC', moment) AS hour_start, orders, usual_orders, usual_deviation
FROM spread WHERE abs(orders - usual_orders) > CASE WHEN usual_deviation < 1 THEN 3 ELSE 3 * usual_deviation END"""
