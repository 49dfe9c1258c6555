"""Readers that turn raw source records into typed rows.

The feeds arrive the way a stream job receives them: Kafka-style topic records
(``topic_partition``, ``record_offset``, ``record_time``, ``value``), socket
lines and JSON lines. Each reader drops redeliveries and unparsable records and
keeps the record position so results can be traced back to the source.
Everything is a Column expression, so Spark pushes the projection into the scan
and keeps parsing inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Arrival order of topic records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("record_time", "topic_partition", "record_offset")
RECORD_ID = ("topic_partition", "record_offset")

# ``\z`` is the absolute end: unlike ``$`` it does not accept a trailing newline.
_DIGITS = r"^[0-9]+\z"
_INT = r"^[+-]?[0-9]+\z"
# A valid chat value in one test: non-empty user, message, all-digit millis.
_CHAT_ROW = r"^[^:]+:[^:]*:[0-9]+\z"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``{data_dir}/{name}.parquet``.

    Jobs bucket time by UTC days and hours, so the session time zone is pinned
    to UTC before any plan is built on the table.
    """
    from eventide.session import ensure_utc
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def once_per_record(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """Keep one copy of each record; redelivered copies are identical rows."""
    return df.dropDuplicates(list(id_cols))


# ---------------------------------------------------------------- chat topic

# Timestamps count microseconds in 64 bits.
_MAX_MILLIS = (2 ** 63 - 1) // 1000


def event_time(millis: Column) -> Column:
    """Digits of epoch milliseconds as a timestamp; null beyond what a timestamp can hold."""
    n = millis.try_cast("bigint")
    return F.when(n <= _MAX_MILLIS, F.timestamp_millis(n))


def chat_fields(value: Column) -> dict[str, Column]:
    """Split ``user:message:millis`` and test each rule.

    Returns the raw parts and the first broken rule (``error``; null when the
    record is a valid chat row).
    """
    parts = F.split(value, ":", -1)
    n = F.size(parts)
    user = F.get(parts, 0)
    message = F.get(parts, 1)
    millis = F.get(parts, 2)
    error = (F.when(value == "", F.lit("empty"))
             .when(n != 3, F.lit("field_count"))
             .when(user == "", F.lit("empty_user"))
             .when(~millis.rlike(_DIGITS), F.lit("bad_millis")))
    ts = F.when(error.isNull(), event_time(millis))
    return {"user": user, "message": message, "millis": millis, "ts": ts, "error": error}


def chat_parse_status(raw: DataFrame) -> DataFrame:
    """Every record once, with its parsed fields when valid and its first broken rule."""
    f = chat_fields(F.col("value"))
    valid = f["error"].isNull()
    return once_per_record(raw).select(
        "topic_partition", "record_offset", "record_time", "value",
        F.when(valid, f["user"]).alias("user"),
        F.when(valid, f["message"]).alias("message"),
        f["ts"].alias("ts"),
        f["error"].alias("error"),
    )


def chat_rows(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid chat rows: ``topic_partition, record_offset, record_time, user, message, ts``.

    ``user`` is kept exactly as written; ``ts`` is the event time carried in the
    value (epoch milliseconds). Validity is one anchored regular expression, the
    same rules ``chat_fields`` checks one by one.
    """
    v = F.col("value")
    src = once_per_record(raw) if dedup else raw
    return (src.where(v.rlike(_CHAT_ROW))
            .select("topic_partition", "record_offset", "record_time",
                    F.substring_index(v, ":", 1).alias("user"),
                    F.substring_index(F.substring_index(v, ":", 2), ":", -1).alias("message"),
                    event_time(F.substring_index(v, ":", -1)).alias("ts")))


def chat_rejects(raw: DataFrame) -> DataFrame:
    """Records that are no chat rows, each once, with their position and the first rule they break."""
    bad = raw.where(~F.col("value").rlike(_CHAT_ROW))
    return chat_parse_status(bad).select("topic_partition", "record_offset", "record_time", "value", "error")


# ----------------------------------------------------------- behavior topic

_END = "\u0002"
_CSV_OPTS = {"nullValue": "\u0001", "emptyValue": "", "quote": '"', "escape": '"',
             "mode": "PERMISSIVE"}


def behavior_fields(value: Column) -> dict[str, Column]:
    """Read ``user_id,behavior`` as one CSV record with double quotes allowed.

    An end mark follows the value as one more field. Only in a record of exactly two
    fields does it come third, so trailing empty fields are not overlooked.
    """
    rec = F.from_csv(F.concat(value, F.lit("," + _END)), "f0 STRING, f1 STRING, f2 STRING", _CSV_OPTS)
    f0, f1, f2 = rec.getField("f0"), rec.getField("f1"), rec.getField("f2")
    user_id = F.when(f0.rlike(r"^\s*[+-]?[0-9]+\s*$"), f0.try_cast("bigint"))
    ok = (value.isNotNull() & (value != "") & f0.isNotNull() & f1.isNotNull()
          & (f2 == _END) & user_id.isNotNull() & (f1 != ""))
    return {"user_id": user_id, "behavior": f1, "ok": ok}


def behavior_rows(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid behavior rows with their record position and broker time."""
    f = behavior_fields(F.col("value"))
    src = once_per_record(raw) if dedup else raw
    return (src.select("topic_partition", "record_offset", "record_time",
                       f["user_id"].alias("user_id"), f["behavior"].alias("behavior"),
                       f["ok"].alias("_ok"))
            .where("_ok").drop("_ok"))


# ------------------------------------------------------------ activity lines

def activity_fields(line: Column) -> dict[str, Column]:
    """``actId,userId,amount`` with each field trimmed of spaces and a 32-bit int."""
    parts = F.split(line, ",", -1)
    vals = [F.trim(F.get(parts, i)) for i in range(3)]
    ints = [F.when(v.rlike(_INT), v.try_cast("int")) for v in vals]
    ok = (F.size(parts) == 3) & ints[0].isNotNull() & ints[1].isNotNull() & ints[2].isNotNull()
    return {"act_id": ints[0], "user_id": ints[1], "amount": ints[2], "ok": ok}


def activity_rows(raw: DataFrame) -> DataFrame:
    """Valid activity lines: ``seq, received_at, act_id, user_id, amount``."""
    f = activity_fields(F.col("line"))
    return (raw.select("seq", "received_at", f["act_id"].alias("act_id"),
                       f["user_id"].alias("user_id"), f["amount"].alias("amount"),
                       f["ok"].alias("_ok"))
            .where("_ok").drop("_ok"))


def activity_rejects(raw: DataFrame) -> DataFrame:
    """Activity lines that do not parse, with their arrival number."""
    f = activity_fields(F.col("line"))
    return raw.where(~f["ok"]).select("seq", "received_at", "line")
