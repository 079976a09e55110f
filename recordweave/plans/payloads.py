"""Jobs that read the payloads of landed topics: payments and device telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.operators.delivery import utc_hour
from recordweave.session import read_table
from recordweave.sources.topics import distinct_records


def payment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct payments per currency (trimmed, upper case) and status: count and total amount in cents.

    Payments without a readable amount count with amount 0; a missing currency or
    status is its own (null) group.
    """
    value = utf8_text("value")
    rows = (
        read_table(spark, base_dir, "topic_records")
        .where(F.col("topic") == "payments")
        .select(
            "topic",
            "partition",
            "offset",
            F.upper(F.trim(F.get_json_object(value, "$.currency"))).alias("currency"),
            F.get_json_object(value, "$.status").alias("status"),
            F.coalesce(F.get_json_object(value, "$.amount_cents").try_cast("long"), F.lit(0).cast("long")).alias("amount"),
        )
    )
    return distinct_records(rows).groupBy("currency", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_cents")
    )


PAYMENT_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") decode(value) AS v FROM topic_records WHERE topic = 'payments')
SELECT upper(trim(json_extract_string(v, '$.currency'))) AS currency, json_extract_string(v, '$.status') AS status,
       count(*) AS payments, sum(coalesce(TRY_CAST(json_extract_string(v, '$.amount_cents') AS BIGINT), 0)) AS amount_cents
FROM d GROUP BY ALL
"""


# A telemetry value: temperature and humidity, such as temp=17.32;hum=85.
TELEMETRY = r"^temp=(-?[0-9]+(?:\.[0-9]+)?);hum=([0-9]+(?:\.[0-9]+)?)$"


def device_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device (key) and UTC hour: readings, unreadable values and average temperature and humidity.

    Values are decoded as UTF-8 with repair; a value that does not have the
    ``temp=..;hum=..`` form counts as unreadable and adds nothing to the averages.
    """
    value = utf8_text("value")
    ok = value.rlike(TELEMETRY)
    rows = (
        read_table(spark, base_dir, "topic_records")
        .where(F.col("topic") == "iot-telemetry")
        .select(
            "topic",
            "partition",
            "offset",
            utf8_text("key").alias("device"),
            utc_hour("timestamp").alias("hour"),
            F.when(ok, F.regexp_extract(value, TELEMETRY, 1)).try_cast("double").alias("temp"),
            F.when(ok, F.regexp_extract(value, TELEMETRY, 2)).try_cast("double").alias("hum"),
        )
    )
    return distinct_records(rows).groupBy("device", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("temp").isNull()).alias("unreadable"),
        F.avg("temp").alias("avg_temp"),
        F.avg("hum").alias("avg_hum"),
    )
