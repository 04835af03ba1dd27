"""Raw API responses to typed launch objects, with every rejection explained.

Bodies are parsed once into Spark's VARIANT type, so each field's JSON type
can be checked before it is read: a quoted number is a string, not a
number, and a value of the wrong type never turns into a plausible one.
A 200 body is either one launch object or a page object whose ``docs``
array holds launch objects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.sources.tables import spread

# JSON type each known launch field must have (null is always allowed).
LAUNCH_FIELDS = {
    "id": "string",
    "flight_number": "bigint",
    "name": "string",
    "date_utc": "string",
    "date_precision": "string",
    "upcoming": "boolean",
    "success": "boolean",
    "rocket": "string",
    "launchpad": "string",
    "details": "string",
}
CORE_FIELDS = {
    "core": "string",
    "flight": "int",
    "gridfins": "boolean",
    "reused": "boolean",
    "legs": "boolean",
    "landing_attempt": "boolean",
    "landing_success": "boolean",
    "landing_type": "string",
    "landpad": "string",
}
# Name of the JSON type that each Spark type is read from, as Spark reports it.
_JSON_TYPE = {"string": "STRING", "bigint": "BIGINT", "int": "BIGINT", "boolean": "BOOLEAN"}

CORE_TYPE = "struct<" + ",".join(f"{k}:{v}" for k, v in CORE_FIELDS.items()) + ">"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parsed_body(feed: DataFrame) -> Column:
    """The body as a variant; null unless the whole text is one JSON value.

    The JSON parser ignores what follows the first value, so the body is parsed inside three brackets: a
    rest then breaks the syntax or adds an element. Only a rest that closes all three itself would pass; where three
    closing brackets meet in the text, the body must also stand as a field. Repeated fields are allowed.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def value(wrapped: Column) -> Column:
        more = [F.try_variant_get(wrapped, path, "variant").isNull() for path in ("$[1]", "$[0][1]", "$[0][0][1]")]
        as_field = F.when(F.col("body").rlike(r"\]\s*\]\s*\]"), F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull()).otherwise(True)
        return F.when(more[0] & more[1] & more[2] & as_field, F.try_variant_get(wrapped, "$[0][0][0]", "variant"))

    return _once(F.try_parse_json(F.concat(F.lit("[[["), "body", F.lit("]]]"))), value)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _array_of(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _is_array(v: Column) -> Column:
    return _type(v).startswith("ARRAY")


def _is_object(v: Column) -> Column:
    return _type(v).startswith("OBJECT")


# The rules for fields are SQL text: one call builds an expression that would take hundreds as columns.

def _value(v: str, spark_type: str) -> str:
    """The variant ``v`` read as ``spark_type`` when its JSON type is the right one, else null."""
    return f"CASE WHEN schema_of_variant({v}) = '{_JSON_TYPE[spark_type]}' THEN try_variant_get({v}, '$', '{spark_type}') END"


def _fits(v: str, spark_type: str) -> str:
    """True when ``v`` is absent, null or of the right JSON type."""
    fits = f"coalesce(schema_of_variant({v}) IN ('{_JSON_TYPE[spark_type]}', 'VOID'), true)"
    if spark_type == "int":         # its JSON type also holds larger numbers
        fits += f" AND (coalesce(schema_of_variant({v}) = 'VOID', true) OR try_variant_get({v}, '$', 'int') IS NOT NULL)"
    return f"({fits})"


def _of(v: str, name: str) -> str:
    return f"variant_get({v}, '$.{name}', 'variant')"


def typed_launch(obj: str = "obj") -> dict[str, Column]:
    """Known fields of a launch object, each null unless of the right JSON type."""
    cols = {k: F.expr(_value(_of(obj, k), t)) for k, t in LAUNCH_FIELDS.items()}
    cols["payloads"] = F.expr(f"transform(try_variant_get({obj}, '$.payloads', 'array<variant>'), e -> {_value('e', 'string')})")
    core = ", ".join(f"'{k}', {_value(_of('e', k), t)}" for k, t in CORE_FIELDS.items())
    cols["cores"] = F.expr(
        f"transform(try_variant_get({obj}, '$.cores', 'array<variant>'), e -> CASE WHEN startswith(schema_of_variant(e), 'OBJECT') THEN named_struct({core}) END)"
    ).cast(f"array<{CORE_TYPE}>")
    return cols


def launch_types_ok(obj: str = "obj") -> Column:
    """True when every known field present has its JSON type, nested core fields too."""
    core = " AND ".join(_fits(_of("e", k), t) for k, t in CORE_FIELDS.items())
    inner = {"payloads": _fits("e", "string"), "cores": f"(schema_of_variant(e) = 'VOID' OR (startswith(schema_of_variant(e), 'OBJECT') AND {core}))"}
    lists = [
        f"(coalesce(schema_of_variant({_of(obj, k)}) = 'VOID', true) OR (startswith(schema_of_variant({_of(obj, k)}), 'ARRAY') "
        f"AND forall(try_variant_get({obj}, '$.{k}', 'array<variant>'), e -> {rule})))" for k, rule in inner.items()]
    return F.expr(" AND ".join([*(_fits(_of(obj, k), t) for k, t in LAUNCH_FIELDS.items() if k != "id"), *lists]))


def responses(feed: DataFrame) -> DataFrame:
    """One row per launch object, and one per response that has none because it was rejected.

    Columns: ``response_id, received_at, doc_idx, obj`` (the object as a variant) and ``reason`` (null for
    objects). A single object has ``doc_idx`` 0; a page's objects count from 0 in its ``docs`` array. The feed is
    read and each body parsed once.
    """
    def entries(v: Column) -> Column:
        docs = _field(v, "docs")
        is_page = F.coalesce(_is_object(v) & _is_array(docs), F.lit(False))
        objects = F.when(is_page, F.coalesce(_array_of(docs), F.array())).otherwise(F.array(v))
        reason = F.when(F.col("status_code") == 200, "malformed").otherwise("status")
        return F.when(v.isNull(), F.array(F.struct(v.alias("obj"), reason.alias("reason")))).otherwise(
            F.transform(objects, lambda o: F.struct(o.alias("obj"), F.lit(None).cast("string").alias("reason"))))

    body = F.when(F.col("status_code") == 200, parsed_body(feed))
    rows = spread(feed.select("response_id", "received_at", "status_code", "body").filter(F.col("status_code").isNotNull()))
    found = rows.select("response_id", "received_at", F.posexplode(_once(body, entries)).alias("doc_idx", "found"))
    return found.select("response_id", "received_at", F.when(F.col("found.reason").isNull(), F.col("doc_idx")).cast("int").alias("doc_idx"), "found.obj", "found.reason")


def feed_objects(feed: DataFrame) -> DataFrame:
    """Every launch object of every 200 response whose body parses as JSON, as in :func:`responses`."""
    return responses(feed).filter(F.col("reason").isNull()).drop("reason")


def rejection(obj: str = "obj") -> Column:
    """Why a launch object is rejected, null if it is not: its id is no string, or a known field has the wrong JSON type."""
    id_ok = F.expr(f"startswith(schema_of_variant({obj}), 'OBJECT') AND schema_of_variant({_of(obj, 'id')}) = 'STRING'")
    return F.when(~F.coalesce(id_ok, F.lit(False)), "missing_id").when(~F.coalesce(launch_types_ok(obj), F.lit(False)), "bad_type")


PARSE_COLUMNS = (
    "response_id", "doc_idx", "received_at", "id", "flight_number", "name", "date_utc",
    "success", "upcoming", "rocket", "launchpad", "payloads", "cores",
)


def parse_feed(feed: DataFrame) -> DataFrame:
    """One typed launch row per feed object; wrong-typed or absent fields are null."""
    o = feed_objects(feed)
    cols = typed_launch()
    return o.select(
        "response_id", "doc_idx", "received_at", *[cols[k].alias(k) for k in PARSE_COLUMNS[3:]]
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Every rejected response or object with its reason.

    ``status``: the response is not a 200. ``malformed``: a 200 body that is
    empty or not JSON. ``missing_id``: an object without a string id.
    ``bad_type``: an object with a known field of the wrong JSON type.
    """
    # Exploding a list of no or one reason keeps Spark from working it out once to filter and once to return it.
    reason = _once(F.coalesce("reason", rejection()), lambda r: F.when(r.isNotNull(), F.array(r)))
    return responses(feed).select("response_id", "doc_idx", F.explode(reason).alias("reason"))


VERSION_COLUMNS = (
    "id", "flight_number", "name", "date_utc", "date_precision", "upcoming", "success",
    "rocket", "launchpad", "payloads", "cores", "details",
)


def feed_versions(feed: DataFrame) -> DataFrame:
    """Valid feed objects as launch versions (``source`` = ``feed``)."""
    checked = feed_objects(feed).filter(rejection().isNull())
    cols = typed_launch()
    return checked.select(
        *[cols[k].alias(k) for k in VERSION_COLUMNS],
        F.col("received_at").alias("version_at"),
        F.lit("feed").alias("source"),
        "response_id",
        "doc_idx",
    )


def snapshot_versions(launches: DataFrame) -> DataFrame:
    """Launch snapshot rows as versions (``source`` = ``snapshot``)."""
    cores = F.col("cores").cast(f"array<{CORE_TYPE}>")
    return launches.select(
        *[c if c != "cores" else cores.alias("cores") for c in VERSION_COLUMNS],
        F.col("fetched_at").alias("version_at"),
        F.lit("snapshot").alias("source"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(None).cast("int").alias("doc_idx"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per id, the newest version; on equal time feed beats snapshot, then the
    larger response id, then the larger position in the page."""
    from touchdown.operators.versions import latest_per_key

    order = F.struct(
        F.col("version_at"),
        F.when(F.col("source") == "feed", 1).otherwise(0),
        F.coalesce(F.col("response_id"), F.lit(-1)),
        F.coalesce(F.col("doc_idx"), F.lit(-1)),
    )
    return latest_per_key(versions, "id", order)
