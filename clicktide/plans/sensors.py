"""Batch and streaming jobs that monitor warehouse temperature sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import ZERO_DURATION, SECOND
from clicktide.operators.alerts import detect_rise_alerts
from clicktide.operators.routing import filter_not_null
from clicktide.plans.inputs import in_utc_sql
from clicktide.sources.tables import read_table
from clicktide.streaming.deadlines import (
    INTAKE,
    SEEN_AT_COLUMN,
    rise_alerts_live,
    rise_alerts_on_wall_clock,
)
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob
from clicktide.streaming.replay import run_event_time_replay, run_wall_clock_replay

HOLD_DURATION = 1 * SECOND
# Sensors have no clock, so arrival time is used as event time.
READING_COLUMNS = {"value": "temperature", "ts": "arrival_ts", "row_id": "reading_id"}


def _usable(readings: DataFrame) -> DataFrame:
    return filter_not_null(readings, "sensor_id", "temperature").filter(
        ~F.isnan("temperature")
    )


def rising_temperature_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return an alert whenever a sensor's temperature rises and does not fall for one second.

    This is the first sign of a cooling failure. An unchanged value neither starts nor cancels the
    timer, and ``reading_id`` identifies the reading that started it.
    """
    readings = _usable(read_table(spark, tables, "sensor_readings"))
    return detect_rise_alerts(readings, ["sensor_id"], HOLD_DURATION, **READING_COLUMNS)


RISING_TEMPERATURE_ALERTS_SQL = f"""
    WITH RECURSIVE moves AS (
        SELECT sensor_id, reading_id, arrival_ts AS ts, row_number() OVER w AS n,
               temperature > lag(temperature) OVER w AS rises,
               temperature < lag(temperature) OVER w AS falls
        FROM {in_utc_sql("sensor_readings", "arrival_ts")}
        WHERE sensor_id IS NOT NULL AND NOT isnan(temperature)
        WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id)),
    climbing AS MATERIALIZED (
        SELECT *, ts + INTERVAL 1 SECOND AS deadline, count(*) FILTER (falls) OVER later AS climb,
               min(ts) FILTER (falls) OVER later AS next_fall
        FROM moves WINDOW later AS (PARTITION BY sensor_id ORDER BY n DESC) QUALIFY rises),
    arming AS (
        SELECT sensor_id, climb, min(n) AS n, min(deadline) AS deadline FROM climbing GROUP BY ALL
        UNION ALL
        SELECT c.sensor_id, c.climb, min(c.n), min(c.deadline)
        FROM arming a JOIN climbing c USING (sensor_id, climb) WHERE c.ts > a.deadline GROUP BY ALL)
    SELECT sensor_id, c.deadline AS alert_ts, reading_id
    FROM arming JOIN climbing c USING (sensor_id, n)
    WHERE next_fall IS NULL OR next_fall > c.deadline"""


def temperature_alerts_live(
    sensor_readings: DataFrame, time: EventTime, target: str
) -> StreamJob:
    """Emit an alert when a temperature rise is sustained for one second of event time."""
    readings = _usable(sensor_readings)
    return rise_alerts_live(
        readings, ["sensor_id"], HOLD_DURATION, time, target, **READING_COLUMNS
    )


def rising_temperature_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay sensor readings with a restart and return alerts for rises sustained for one second.

    The watermark is global, so an alert still fires if a sensor stops reporting after a rise.
    """
    readings = read_table(spark, tables, "sensor_readings")
    # Event time is arrival time, so replaying in arrival order produces no out-of-order readings.
    return run_event_time_replay(
        temperature_alerts_live, readings, delay=ZERO_DURATION
    ).read()


RISING_TEMPERATURE_ALERTS_STREAM_SQL = RISING_TEMPERATURE_ALERTS_SQL


def wall_clock_alerts_live(sensor_readings: DataFrame, target: str) -> StreamJob:
    """Emit an alert when a temperature rise is sustained for one second of processing time."""
    columns = {"value": "temperature", "arrival": ["arrival_ts", "reading_id"]}
    readings = _usable(sensor_readings)
    return rise_alerts_on_wall_clock(
        readings, ["sensor_id"], HOLD_DURATION, target, **columns
    )


def wall_clock_temperature_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading with its processing timestamp and the alert it triggered, if any.

    An alert fires after one second of processing time following a rise with no subsequent fall,
    even if all sensors stop reporting, for example during a warehouse power outage.
    """
    readings = read_table(spark, tables, "sensor_readings")
    job = run_wall_clock_replay(wall_clock_alerts_live, readings, HOLD_DURATION)
    alerts = job.read().selectExpr("reading_id", "alert_ts", "emitted_at AS fired_at")
    ingested_readings = job.read(INTAKE).select(
        "reading_id", "sensor_id", SEEN_AT_COLUMN
    )
    return ingested_readings.join(alerts, "reading_id", "left")
