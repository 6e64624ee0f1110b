"""Column expressions for web-server access-log lines in combined log format.

All parsing is done with JVM regular expressions (``regexp_extract``), so it
stays inside whole-stage code generation; nothing runs in Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.timeparse import month_number, utc_from_fields

# ip ident user [date_time] "method endpoint protocol" status bytes, anything after.
ACCESS_LOG_PATTERN = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)')
# The usage report's stricter form: numeric ip, shortest quoted request, quoted referer and agent.
USAGE_LOG_PATTERN = (r'^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) (\d+|-) '
                     r'"([^"]+)" "([^"]+)"')

PARSED_COLUMNS = ["ip", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
                  "response_code", "content_size"]


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into parsed rows (nine columns) and rejected raw lines.

    A ``-`` byte count becomes 0.  ``keep`` names extra input columns carried
    along on both outputs.
    """
    line = F.col(line_col)
    ok = line.rlike(ACCESS_LOG_PATTERN)

    def group(i: int) -> Column:
        return F.regexp_extract(line, ACCESS_LOG_PATTERN, i)

    size = group(9)
    parsed = lines.where(ok).select(
        *keep,
        group(1).alias("ip"), group(2).alias("client_identd"), group(3).alias("user_id"),
        group(4).alias("date_time"), group(5).alias("method"), group(6).alias("endpoint"),
        group(7).alias("protocol"), group(8).cast("int").alias("response_code"),
        F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")).alias("content_size"))
    rejects = lines.where(~ok | line.isNull()).select(*keep, line.alias("line"))
    return parsed, rejects


DATE_TIME_PATTERN = r"^(\d{1,2})/(\w{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+\-])(\d{2})(\d{2})$"


def event_time_utc(date_time: Column) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss +hhmm`` to a zone-less UTC timestamp; null if it is not a valid time."""
    def part(i: int) -> Column:
        return F.regexp_extract(date_time, DATE_TIME_PATTERN, i)

    def num(i: int) -> Column:
        return part(i).try_cast("int")

    return utc_from_fields(num(3), month_number(part(2)), num(1), num(4), num(5), num(6),
                           part(7), num(8), num(9))
