"""Ingestion of the raw logs: validate every record once, split valid rows from rejected ones.

Each parser returns a :class:`Parsed` pair of DataFrames over the same projection, so a caller
that needs both sides (an ingestion job writing a table and a quarantine) evaluates the parsing
expressions in one pass. Everything is built from JVM-side expressions (``split``, ``rlike``,
``try_cast``) that stay inside whole-stage code generation; nothing runs in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import strip_final_cr
from adpulse.functions.timeutil import utc_day_text
from adpulse.sources import tables

# "$" would also match before a final line end, so every pattern ends in "\z".
INT64 = r"^[+-]?[0-9]+\z"
INT_LIST = r"^(null|[+-]?[0-9]+(,[+-]?[0-9]+)*)\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

CLICK_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "event_time",
    "arrival",
    "dt",
    "area",
    "city",
    "user_id",
    "ad_id",
]

AD_LOG_COLUMNS = ["ts", "province", "city", "user_id", "ad_id"]


@dataclass(frozen=True)
class Parsed:
    """Valid rows and rejected records of one parse.

    ``labeled`` (when given) holds every record once with ``status`` ('valid' / 'rejected'),
    the typed columns (NULL for rejected records), ``line`` and ``reason``: one projection that
    an ingestion job can write in a single pass.
    """

    valid: DataFrame
    rejected: DataFrame
    labeled: DataFrame | None = None


# Up to 18 digits always fits in 64 bits, so a plain cast (no overflow handling) is safe and
# fast; only longer text needs the overflow-checking cast.
_INT_SHORT = r"^[+-]?[0-9]{1,18}\z"
_LIST_SHORT = r"^[+-]?[0-9]{1,18}(,[+-]?[0-9]{1,18})*\z"


def int64(text: Column) -> Column:
    """A 64-bit integer from decimal text; NULL when the text is not one (or overflows)."""
    return F.when(text.rlike(_INT_SHORT), text.cast("bigint")).when(text.rlike(INT64), text.try_cast("bigint"))


def int_list(text: Column) -> Column:
    """A list of 64-bit integers from ``a,b,c`` text; NULL for the text ``null`` or bad input.

    A plain array cast (no lambda), so the expression stays inside whole-stage code generation.
    An element that overflows 64 bits becomes NULL, which the parsers reject.
    """
    items = F.split(text, ",", -1)
    return (
        F.when(text == "null", F.lit(None).cast("array<bigint>"))
        .when(text.rlike(_LIST_SHORT), items.cast("array<bigint>"))
        .when(text.rlike(INT_LIST), items.try_cast("array<bigint>"))
    )


# Epoch milliseconds whose microseconds still fit in 64 bits; beyond this a timestamp would overflow.
MAX_EPOCH_MS = 9_223_372_036_854_775


def epoch_ms(text: Column) -> Column:
    """Epoch milliseconds from decimal text; NULL when not an integer or out of timestamp range."""
    ms = int64(text)
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ms)


def _no_overflow(parsed: Column, short: Column) -> Column:
    """A parsed list is complete: short elements cannot overflow; long ones are checked."""
    return parsed.isNotNull() & (short | (F.size(F.array_compact(parsed)) == F.size(parsed)))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = None
    for label, ok in checks:
        reason = F.when(~ok, F.lit(label)) if reason is None else reason.when(~ok, F.lit(label))
    return reason


def _emit_where(df: DataFrame, ok: Column, *cols: str | Column) -> DataFrame:
    """Rows of ``df`` where ``ok`` holds, projected to ``cols``.

    Emitted through a 0-or-1-element ``inline`` generator instead of a filter: a filter would be
    pushed below the projection that computed the parsed columns, with every parsing
    expression copied into it, so each line would be parsed twice. The generator keeps the
    parse in one code-generated projection that is evaluated once per line.
    """
    keep = F.when(ok, F.lit(1)).otherwise(F.lit(0))
    return df.select(F.inline(F.slice(F.array(F.struct(*cols)), F.lit(1), keep)))


def _labeled(df: DataFrame, valid_cols: list[str], reject_cols: list[str]) -> DataFrame:
    """Every record once: ``status``, the valid columns (NULL when rejected) and the reject
    columns (the raw record and ``reason``); ``df`` carries ``reason``, NULL when valid."""
    ok = F.col("reason").isNull()
    return df.select(
        *[F.when(ok, F.col(c)).alias(c) for c in valid_cols],
        *reject_cols,
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )


# ---------------------------------------------------------------------------------------------
# User action log
# ---------------------------------------------------------------------------------------------


def parse_action_lines(raw: DataFrame) -> Parsed:
    """Parse ``value`` lines of the user action log (13 fields separated by '_').

    Valid rows carry the typed columns of :data:`ACTION_COLUMNS` plus ``line``, the original text,
    used to break ties in session order. Rejected rows carry ``line`` and ``reason``.
    """
    split = raw.select(F.col("value").alias("line"), F.split(strip_final_cr(F.col("value")), "_", -1).alias("_f"))
    f = F.col("_f")

    def field(i: int) -> Column:
        return F.get(f, i)

    date_txt, time_txt = field(0), field(4)
    ints = [("user_id", 1), ("page_id", 3), ("click_category_id", 6), ("click_product_id", 7), ("city_id", 12)]
    lists = [("order_category_ids", 8), ("order_product_ids", 9), ("pay_category_ids", 10), ("pay_product_ids", 11)]
    typed = split.select(
        "line",
        F.size(f).alias("_n"),
        # The shape is checked by the pattern; the non-throwing casts then reject impossible
        # dates and times (a 30th of February) and read the wall clock as UTC.
        F.when(date_txt.rlike(DATE), date_txt.try_cast("date")).alias("date"),
        F.when(time_txt.rlike(DATE_TIME), F.concat(time_txt, F.lit("Z")).try_cast("timestamp")).alias("action_time"),
        field(2).alias("session_id"),
        field(5).alias("_keyword"),
        *[int64(field(i)).alias(name) for name, i in ints],
        *[int_list(field(i)).alias(name) for name, i in lists],
        *[(field(i) == "null").alias(f"_{name}_null") for name, i in lists],
        *[((field(i) == "null") | field(i).rlike(_LIST_SHORT)).alias(f"_{name}_short") for name, i in lists],
    )
    c = F.col
    checks = [
        ("field_count", c("_n") == 13),
        ("date", c("date").isNotNull()),
        ("time", c("action_time").isNotNull()),
        ("session_id", F.length(c("session_id")) > 0),
        *[(name, c(name).isNotNull()) for name, _ in ints],
        *[(name, c(f"_{name}_null") | _no_overflow(c(name), c(f"_{name}_short"))) for name, _ in lists],
    ]
    ok = None
    for _, check in checks:
        ok = check if ok is None else ok & check
    ok = F.coalesce(ok, F.lit(False))

    def no_sentinel(name: str) -> Column:
        return F.when(c(name) != -1, c(name)).alias(name)

    out = {name: c(name) for name in ACTION_COLUMNS}
    out["search_keyword"] = F.when(c("_keyword") != "null", c("_keyword")).alias("search_keyword")
    out["click_category_id"] = no_sentinel("click_category_id")
    out["click_product_id"] = no_sentinel("click_product_id")
    reason = _first_failure(checks)
    valid = _emit_where(typed, ok, *[out[name] for name in ACTION_COLUMNS], "line")
    rejected = _emit_where(typed, ~ok, "line", reason.alias("reason"))
    labeled = typed.select(
        *[F.when(ok, out[name]).alias(name) for name in ACTION_COLUMNS],
        "line",
        reason.alias("reason"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    return Parsed(valid, rejected, labeled)


def user_actions(spark: SparkSession, tables_dir: str) -> Parsed:
    """Parsed user action log of a tables folder."""
    return parse_action_lines(tables.read_table(spark, tables_dir, tables.USER_VISIT_ACTION))


def valid_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid action rows (with ``line``) of a tables folder; repeated lines stay repeated."""
    return user_actions(spark, tables_dir).valid


def parse_user_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid line of the user action log, in the 13-field layout."""
    return valid_actions(spark, tables_dir).select(*ACTION_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Ad-click topic records
# ---------------------------------------------------------------------------------------------


def parse_click_records(records: DataFrame) -> Parsed:
    """Decode topic records whose ``value`` is UTF-8 text ``ts,area,city,user,ad``.

    Works unchanged on a batch read of the topic and on a streaming read. Valid rows carry
    :data:`CLICK_COLUMNS`; rejected rows carry topic, partition, offset, value and reason.
    """
    text = F.col("value").cast("string")
    utf8_ok = F.col("value").isNotNull() & F.is_valid_utf8(text)
    f = F.split(text, ",", -1)

    def field(i: int) -> Column:
        return F.get(f, i)

    ts, user, ad = epoch_ms(field(0)), int64(field(3)), int64(field(4))
    area, city = field(1), field(2)
    reason = _first_failure(
        [
            ("utf8", utf8_ok),
            ("field_count", F.size(f) == 5),
            ("ts", ts.isNotNull()),
            ("area", F.length(area) > 0),
            ("city", F.length(city) > 0),
            ("user", user.isNotNull()),
            ("ad", ad.isNotNull()),
        ]
    )
    event_time = F.timestamp_millis(ts)
    parsed = records.select(
        "topic",
        "partition",
        "offset",
        F.col("value"),
        reason.alias("reason"),
        event_time.alias("event_time"),
        F.col("timestamp").alias("arrival"),
        utc_day_text(event_time).alias("dt"),
        area.alias("area"),
        city.alias("city"),
        user.alias("user_id"),
        ad.alias("ad_id"),
    )
    valid = _emit_where(parsed, F.col("reason").isNull(), *CLICK_COLUMNS)
    rejected = _emit_where(parsed, F.col("reason").isNotNull(), "topic", "partition", "offset", "value", "reason")
    return Parsed(valid, rejected)


def ad_clicks(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse_click_records(tables.read_table(spark, tables_dir, tables.AD_CLICK_MESSAGES))


def parse_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click rows of every valid ad-click topic record."""
    return ad_clicks(spark, tables_dir).valid


# ---------------------------------------------------------------------------------------------
# Space-separated ad log
# ---------------------------------------------------------------------------------------------


def parse_ad_log_lines(raw: DataFrame) -> Parsed:
    """Parse ``ts province city user ad`` lines (single spaces; trailing spaces are harmless)."""
    line = F.col("value")
    f = F.split(F.regexp_replace(line, r" +\z", ""), " ", -1)
    vals = [epoch_ms(F.get(f, 0))] + [int64(F.get(f, i)) for i in range(1, 5)]
    checks = [("field_count", (F.size(f) == 5) & (F.regexp_replace(line, r" +\z", "") != ""))]
    checks += [(name, v.isNotNull()) for name, v in zip(AD_LOG_COLUMNS, vals)]
    reason = _first_failure(checks)
    parsed = raw.select(
        line.alias("line"),
        reason.alias("reason"),
        F.timestamp_millis(vals[0]).alias("ts"),
        *[v.alias(name) for name, v in zip(AD_LOG_COLUMNS[1:], vals[1:])],
    )
    return Parsed(
        _emit_where(parsed, F.col("reason").isNull(), *AD_LOG_COLUMNS),
        _emit_where(parsed, F.col("reason").isNotNull(), "line", "reason"),
        _labeled(parsed, AD_LOG_COLUMNS, ["line", "reason"]),
    )


def parse_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (ts, province, city, user_id, ad_id) of every valid ad log line."""
    return parse_ad_log_lines(tables.read_table(spark, tables_dir, tables.AGENT_LOG)).valid


# ---------------------------------------------------------------------------------------------
# People JSON lines
# ---------------------------------------------------------------------------------------------

_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def parse_people_lines(raw: DataFrame) -> Parsed:
    """Apply the fixed schema (username string, age bigint) to JSON-object lines.

    Lines are parsed once into a VARIANT, so the JSON type of each field is known exactly: a
    username is kept only when it is a JSON string and an age only when it is a JSON integer
    (not quoted, no fraction, within 64 bits). Lines that are not one JSON object are rejected.
    """
    line = F.trim(F.col("value"))
    # The parser stops after the first value; text after it breaks the line inside brackets or braces.
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
    alone &= F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    staged = raw.select(F.col("value").alias("line"), F.when(alone, F.try_parse_json(line)).alias("_doc"))
    name_type = F.expr("lower(schema_of_variant(variant_get(_doc, '$.username')))")
    age_type = F.expr("lower(schema_of_variant(variant_get(_doc, '$.age')))")
    age_is_int = age_type.isin(*_INTEGRAL) | age_type.rlike(r"^decimal\([0-9]+,0\)$")
    # 1.0 has an integer type in a VARIANT, but not in the text.
    age_is_int &= F.get_json_object("line", "$.age").rlike(r"^-?[0-9]+\z")
    parsed = staged.select(
        "line",
        F.when(F.col("_doc").isNull(), F.lit("json"))
        .when(~F.schema_of_variant("_doc").startswith("OBJECT"), F.lit("not_object"))
        .alias("reason"),
        F.when(name_type == "string", F.expr("variant_get(_doc, '$.username', 'string')")).alias("username"),
        F.when(age_is_int, F.expr("try_variant_get(_doc, '$.age', 'bigint')")).alias("age"),
    )
    return Parsed(
        _emit_where(parsed, F.col("reason").isNull(), "username", "age"),
        _emit_where(parsed, F.col("reason").isNotNull(), "line", "reason"),
        _labeled(parsed, ["username", "age"], ["line", "reason"]),
    )


def load_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (username, age) of every valid people line."""
    return parse_people_lines(tables.read_table(spark, tables_dir, tables.PEOPLE)).valid


# ---------------------------------------------------------------------------------------------
# The same parses stated in DuckDB SQL, as common table expressions over the raw tables.
# Queries' expected-result SQL starts with ``WITH <cte>, ...``; the test suite runs it in DuckDB.
# ---------------------------------------------------------------------------------------------

_SQL_INT = "[+-]?[0-9]+"
_SQL_LIST = "null|[+-]?[0-9]+(,[+-]?[0-9]+)*"


def _sql_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_SQL_INT}') THEN TRY_CAST({expr} AS BIGINT) END"


def _sql_list(expr: str) -> str:
    return (
        f"CASE WHEN {expr} <> 'null' AND regexp_full_match({expr}, '{_SQL_LIST}') "
        f"THEN list_transform(string_split({expr}, ','), lambda x: TRY_CAST(x AS BIGINT)) END"
    )


def _sql_list_ok(expr: str, parsed: str) -> str:
    return f"({expr} = 'null' OR (regexp_full_match({expr}, '{_SQL_LIST}') AND len(list_filter({parsed}, lambda x: x IS NULL)) = 0))"


VALID_ACTIONS_CTE = f"""
actions_split AS (
    SELECT value AS line, string_split(regexp_replace(value, '\\r$', ''), '_') AS f
    FROM user_visit_action
),
actions_typed AS (
    SELECT
        line,
        len(f) = 13 AS n_ok,
        CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS date,
        {_sql_int('f[2]')} AS user_id,
        f[3] AS session_id,
        {_sql_int('f[4]')} AS page_id,
        CASE WHEN regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS action_time,
        f[6] AS kw,
        {_sql_int('f[7]')} AS cc,
        {_sql_int('f[8]')} AS cp,
        f[9] AS oc_t, f[10] AS op_t, f[11] AS pc_t, f[12] AS pp_t,
        {_sql_list('f[9]')} AS oc,
        {_sql_list('f[10]')} AS op,
        {_sql_list('f[11]')} AS pc,
        {_sql_list('f[12]')} AS pp,
        {_sql_int('f[13]')} AS city_id
    FROM actions_split
),
actions_checked AS (
    SELECT *,
        n_ok AND date IS NOT NULL AND action_time IS NOT NULL AND length(session_id) > 0
        AND user_id IS NOT NULL AND page_id IS NOT NULL AND cc IS NOT NULL AND cp IS NOT NULL AND city_id IS NOT NULL
        AND {_sql_list_ok('oc_t', 'oc')} AND {_sql_list_ok('op_t', 'op')}
        AND {_sql_list_ok('pc_t', 'pc')} AND {_sql_list_ok('pp_t', 'pp')} AS is_valid
    FROM actions_typed
),
actions AS (
    SELECT date, user_id, session_id, page_id, action_time,
        CASE WHEN kw <> 'null' THEN kw END AS search_keyword,
        CASE WHEN cc <> -1 THEN cc END AS click_category_id,
        CASE WHEN cp <> -1 THEN cp END AS click_product_id,
        oc AS order_category_ids, op AS order_product_ids, pc AS pay_category_ids, pp AS pay_product_ids,
        city_id, line
    FROM actions_checked
    WHERE is_valid
)"""

VALID_CLICKS_CTE = f"""
clicks_split AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival,
        string_split(try(decode(value)), ',') AS f
    FROM ad_click_messages
),
clicks_typed AS (
    SELECT topic, "partition", "offset", arrival, f,
        {_sql_int('f[1]')} AS ts, f[2] AS area, f[3] AS city,
        {_sql_int('f[4]')} AS user_id, {_sql_int('f[5]')} AS ad_id
    FROM clicks_split
),
clicks AS (
    SELECT topic, "partition", "offset", epoch_ms(ts) AS event_time, arrival,
        strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, area, city, user_id, ad_id
    FROM clicks_typed
    WHERE f IS NOT NULL AND len(f) = 5 AND ts IS NOT NULL AND abs(ts) <= 9223372036854775
      AND length(area) > 0 AND length(city) > 0
      AND user_id IS NOT NULL AND ad_id IS NOT NULL
)"""

VALID_AD_LOG_CTE = f"""
ad_log_split AS (
    SELECT value AS line, string_split(regexp_replace(value, ' +$', ''), ' ') AS f FROM agent_log
),
ad_log AS (
    SELECT epoch_ms({_sql_int('f[1]')}) AS ts, {_sql_int('f[2]')} AS province, {_sql_int('f[3]')} AS city,
        {_sql_int('f[4]')} AS user_id, {_sql_int('f[5]')} AS ad_id
    FROM ad_log_split
    WHERE len(f) = 5 AND regexp_replace(line, ' +$', '') <> ''
      AND {_sql_int('f[1]')} IS NOT NULL AND abs({_sql_int('f[1]')}) <= 9223372036854775
      AND {_sql_int('f[2]')} IS NOT NULL AND {_sql_int('f[3]')} IS NOT NULL
      AND {_sql_int('f[4]')} IS NOT NULL AND {_sql_int('f[5]')} IS NOT NULL
)"""

VALID_PEOPLE_CTE = """
people_json AS (
    SELECT trim(value) AS doc FROM people
),
people_rows AS (
    SELECT
        CASE WHEN json_type(doc, '$.username') = 'VARCHAR' THEN json_extract_string(doc, '$.username') END AS username,
        CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.age') AS BIGINT) END AS age
    FROM people_json
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
)"""

PARSE_AD_LOG_SQL = f"WITH {VALID_AD_LOG_CTE}\nSELECT ts, province, city, user_id, ad_id FROM ad_log"
