"""Order lines from rejected messages that are intact but misshapen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.payload import payload_text
from tavola.operators.silver import gives_lines, lines_from_parsed, parse_records
from tavola.schemas import ORDER_KEYS, SILVER_COLUMNS
from tavola.session import ensure_checkpoint_dir


def _is_whole(text: Column) -> Column:
    """True if no text follows the JSON value that ``text`` starts with."""
    whole = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"complete":1}')), "value string, complete int")
    return whole["complete"].isNotNull()


def _stated(value: Column) -> Column:
    """The JSON text of a field, or null where the field is absent or null."""
    text = F.to_json(value)
    return F.when(text != "null", text)


def _repaired(orders: DataFrame) -> DataFrame:
    """Each order object (``fields``, a map of its top-level values) as a payload of the
    expected shape, with the repairs that its lines depend on."""
    exact = {key: _stated(F.col("fields")[key]) for key in ORDER_KEYS}
    found = orders
    for key in ORDER_KEYS:
        same = F.map_values(F.map_filter("fields", lambda k, v: (F.lower(k) == key) & _stated(v).isNotNull()))
        found = found.withColumn(f"_{key}", F.coalesce(exact[key], _stated(F.get(same, F.lit(0)))))
    single = F.col("_items").startswith("{")
    items = F.when(single, F.concat(F.lit("["), "_items", F.lit("]"))).otherwise(F.col("_items"))
    texts = [F.concat(F.lit(f'"{key}":'), items if key == "items" else F.col(f"_{key}")) for key in ORDER_KEYS]
    other_case = exact["order_id"].isNull() | exact["items"].isNull()
    repairs = [("array_payload", F.col("in_array")), ("key_case", other_case), ("single_item", single)]
    return found.select(
        "partition",
        "offset",
        "timestamp",
        F.concat(F.lit("{"), F.concat_ws(",", *texts), F.lit("}")).cast("binary").alias("value"),
        F.concat_ws(",", *[F.when(needed, F.lit(name)) for name, needed in repairs]).alias("repairs"),
    )


def recovered_order_lines(records: DataFrame) -> DataFrame:
    """Lines that rejected records give after three repairs, with their partition and
    the ``repairs`` without which a line would be missing:

    - ``key_case``: a key counts if it differs from an absent or null one in case only;
    - ``array_payload``: an array gives one order for each object directly in it;
    - ``single_item``: an object in place of the items counts as the only item.

    Lines of orders that already have lines are left out. An object that repeats a key
    can't be told apart safely and stays rejected."""
    ensure_checkpoint_dir(records.sparkSession)
    parsed = parse_records(records, keep=("partition", "offset", "value"))
    value = F.try_parse_json("text")
    kind = F.schema_of_variant(value)
    rejected = (
        parsed.where(~gives_lines())
        .select("partition", "offset", F.col("kafka_timestamp").alias("timestamp"), payload_text(F.col("value")).alias("text"))
        .where(_is_whole(F.col("text")))
        .select("partition", "offset", "timestamp", value.alias("value"), kind.startswith("ARRAY").alias("in_array"))
    )
    elements = F.when(F.col("in_array"), F.try_variant_get("value", "$", "array<variant>")).otherwise(F.array("value"))
    orders = (
        rejected.select("partition", "offset", "timestamp", "in_array", F.explode(elements).alias("order"))
        .where(F.schema_of_variant("order").startswith("OBJECT"))
        .withColumn("fields", F.try_variant_get("order", "$", "map<string,variant>"))
    )
    extra = ("partition", "repairs")
    lines = lines_from_parsed(parse_records(_repaired(orders), keep=("offset", *extra)), extra)
    lines = lines.select(*SILVER_COLUMNS, *extra).checkpoint()
    ids = lines.select("order_id").distinct()
    known = parsed.where(gives_lines()).select("order_id").join(ids, "order_id", "left_semi").distinct()
    return lines.join(known, "order_id", "left_anti")
