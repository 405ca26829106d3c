"""Column expressions for wall-clock timestamps.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, regexp_replace, trunc

from fareloom.functions.columns import column


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    timestamp = column(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(column(timestamp).cast("date"), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``, e.g. ``2025-03``."""
    return regexp_replace(month_start(timestamp).cast("string"), "-01$", "")
