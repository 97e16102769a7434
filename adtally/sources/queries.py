"""Full and incremental scans of the source table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.period import LAST_WEEK_START
from adtally.session import new_scratch_path
from adtally.sources.cursor import save_cursor, scan_from_cursor
from adtally.sources.readers import get_input_source


def scan_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source events with the 19 declared columns."""
    return get_input_source(data_dir, "tracking").read(spark)


def scan_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events incrementally from a saved cursor that is one week old."""
    cursor_path = f"{new_scratch_path(spark, 'consumer')}/cursor.json"
    save_cursor(spark, cursor_path, LAST_WEEK_START)
    return scan_from_cursor(spark, get_input_source(data_dir, "tracking"), cursor_path)
