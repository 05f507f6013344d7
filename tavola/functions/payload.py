"""Decoding and parsing of order message payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.schemas import ORDER_SCHEMA


def payload_text(value: Column) -> Column:
    """The record value as UTF-8 text; each invalid byte becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# The payload is parsed as the first field of a larger object. Its last field is
# only reached if no text follows the payload's own end.
_WHOLE = T.StructType(
    [T.StructField("order", ORDER_SCHEMA), T.StructField("complete", T.IntegerType()), T.StructField("flagged", T.StringType())]
)
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flagged"}
_ITEM_SCHEMA = ORDER_SCHEMA["items"].dataType.elementType

# What the parser makes of a boolean, an object, an array, or a number that may have
# been written differently, where text was expected.
_SUSPECT = r"(?m)^(true|false|-?0|[\[{].*|-?\d+(\.\d+(E-?\d+)?|E-?\d+))$"
_MISFITS = ("boolean", "array<string>", "struct<_:string>")


def _text_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def _careful_sql(json: str, schema: T.StructType) -> str:
    """SQL that parses the object ``json`` so that its text fields are null where it has a
    boolean, an array or an object, and written as in the payload (column ``_text``) where it
    has a number. The elements of ``items`` are parsed one by one.

    It is text, as a session parses text faster than it takes so many column calls."""
    names = _text_fields(schema)
    kinds = [", ".join(f"{x} {kind}" for x in names) for kind in (*_MISFITS, "double")]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    parses = [f"from_json({json}, '{columns}', map({_OPTIONS_SQL})) AS sent"]
    parses += [f"from_json({json}, '{kind}') AS k{k}" for k, kind in enumerate(kinds)]

    def field(x: str) -> str:
        if x == "items":
            return _ITEMS_SQL
        if x not in names:
            return f"o.sent.{x}"
        misfit = " OR ".join(f"o.k{k}.{x} IS NOT NULL" for k in range(len(_MISFITS)))
        written = rf"""regexp_extract_all(_text, r'"{x}"\s*:\s*(-?\d[\d.eE+-]*)', 1)"""
        number = f"get(filter({written}, w -> try_cast(w AS double) = o.k{len(_MISFITS)}.{x}), 0)"
        return f"CASE WHEN NOT ({misfit}) THEN coalesce({number}, o.sent.{x}) END"

    fields = ", ".join(f"{field(x)} AS {x}" for x in schema.names)
    # The array gives the parsed object a name, so that it is parsed once for all fields.
    return f"get(transform(array(struct({', '.join(parses)})), o -> CASE WHEN o.sent IS NOT NULL THEN struct({fields}) END), 0)"


_OPTIONS_SQL = ", ".join(f"'{k}', '{v}'" for k, v in _STRICT.items())
# Elements of the items array that are no object are null; null if items is no array.
# Quotes inside a JSON string are escaped, so only a real object occurs as it is.
_ITEMS_SQL = f"""transform(from_json(_text, 'items array<string>').items, i ->
    CASE WHEN startswith(i, '{{') AND contains(from_json(_text, 'items string').items, i) THEN {_careful_sql("i", _ITEM_SCHEMA)} END)"""
_ORDER_SQL = _careful_sql("_text", ORDER_SCHEMA)


def parse_order(records: DataFrame, keep: list) -> DataFrame:
    """``keep`` columns of each record plus its order struct ``o``, with
    ``is_object`` set to true.

    Filter on the expanded fields only above a generator (as
    ``silver.parse_records`` does): a filter placed directly on ``o`` would be
    pushed below this projection with a copy of the parse in it.

    A payload that is not exactly one JSON object gives a null struct. Keys match
    case-sensitively and unknown keys are ignored. A field whose JSON type does not
    fit the schema is null on its own; a JSON number in a text field keeps its
    text.

    Ordinary payloads are parsed once. Those that lost their items, or have text that may
    not have been text, are looked at again field by field."""
    texts = records.select(*keep, payload_text(F.col("value")).alias("_text"))
    whole = F.from_json(F.concat(F.lit('{"order":'), "_text", F.lit(',"complete":1}')), _WHOLE, _STRICT)
    parsed = texts.select(*keep, "_text", whole.alias("_whole"))
    order, text = F.col("_whole.order"), F.col("_text")
    shown = [order[x] for x in _text_fields(ORDER_SCHEMA)] + [order["items"][x] for x in _text_fields(_ITEM_SCHEMA)]
    suspect = F.concat_ws("\n", *shown).rlike(_SUSPECT)
    # After a number that is cut off, the parser goes on at the wrong level. It flags
    # such records, and those with a mistyped field; only these are looked at again.
    sound = F.col("_whole.flagged").isNull() | F.json_object_keys(text).isNotNull()
    found = order.isNotNull() & F.col("_whole.complete").isNotNull() & sound
    typed = F.when(found, F.when(suspect, F.expr(_ORDER_SQL)).otherwise(order))
    typed = parsed.select(*keep, "_text", typed.alias("_order"))
    order = F.col("_order")
    items = F.when(order["items"].isNull(), F.expr(_ITEMS_SQL)).otherwise(order["items"])
    fields = [(items if x == "items" else order[x]).alias(x) for x in ORDER_SCHEMA.names]
    return typed.select(*keep, F.when(order.isNotNull(), F.struct(*fields, F.lit(True).alias("is_object"))).alias("o"))


def item_count(items: Column) -> Column:
    """Number of elements of an items array (null elements count); null when the
    array is null. Independent of the session's size-of-null setting."""
    return F.when(items.isNotNull(), F.size(items))


def line_revenue(items: Column) -> Column:
    """Sum of the non-null item subtotals of one message; null when there are none."""
    subtotals = F.filter(F.transform(items, lambda i: i["subtotal"]), lambda s: s.isNotNull())
    return F.when(
        F.size(subtotals) > 0,
        F.aggregate(subtotals, F.lit(0.0).cast("double"), lambda acc, s: acc + s),
    )


def non_null_quantity_sum(items: Column) -> Column:
    """Sum of the non-null item quantities of one message (0 when none)."""
    return F.aggregate(
        items,
        F.lit(0).cast("long"),
        lambda acc, i: acc + F.coalesce(i["quantity"].cast("long"), F.lit(0).cast("long")),
    )
