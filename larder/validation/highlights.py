"""Extract the report's opening highlights from the KPI tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import labels
from larder.operators.reshape import union_with_source

# Number of entries to report per topic. Other topics default to 1.
TOP_N_BY_TOPIC = {"weekday": 2, "hour": 6}


def get_top_entries(kpi_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the top rows of each KPI table as (topic, place, label, total).

    The last two columns of each table must be a label and a count. Rows with the unknown or
    first-order label are excluded.
    """
    counts_by_topic = {
        topic: df.select(df.columns[-2:]).toDF("label", "total")
        for topic, df in kpi_tables.items()
    }
    rank_window = Window.partitionBy("topic").orderBy(F.desc("total"), "label")
    rank_limits = [
        F.when(F.col("topic") == topic, top_n)
        for topic, top_n in TOP_N_BY_TOPIC.items()
    ]
    return (
        union_with_source("topic", counts_by_topic)
        .where(~F.col("label").isin(labels.UNKNOWN, labels.FIRST_ORDER_LABEL))
        .select(
            "topic", F.row_number().over(rank_window).alias("place"), "label", "total"
        )
        .where(F.col("place") <= F.coalesce(*rank_limits, F.lit(1)))
    )
