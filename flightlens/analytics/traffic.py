"""Airport traffic volume and concentration metrics.

A movement is a departure or an arrival. Cancelled flights are included, since the delay columns
are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from flightlens.functions import schedule
from flightlens.functions.predicates import has_distinct_endpoints, all_not_null
from flightlens.operators.distributions import pareto_split, rank_head_tail
from flightlens.operators.malformed import (
    ERROR_CODE,
    OnMalformed,
    should_bucket_malformed,
)
from flightlens.operators.ranges import SumFrame, add_sliding_sums
from flightlens.operators.ranking import (
    TiePolicy,
    row_number_in_group,
    apply_tie_policy,
    top_n,
)

# (label, column) for the six Pareto report lines. Downstream consumers expect these labels.
PARETO_LINES = (
    ("Total airports: ", "airports"),
    ("Total DEP+ARR count: ", "total"),
    ("sum_top20 count: ", "head_total"),
    ("sum_bott80 count: ", "tail_total"),
    ("Top 20% airports share: ", "head_share"),
    ("Bottom 80% airports share: ", "tail_share"),
)
_HEAD_TAIL_SWAP = {
    "head_total": "tail_total",
    "tail_total": "head_total",
    "head_share": "tail_share",
    "tail_share": "head_share",
}


def explode_flight_endpoints(
    flights: DataFrame, keep: Sequence[str] = (), on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Explode each flight into one ``airport`` row per non-null endpoint, with ``keep`` columns.

    With ``"bucket"``, a flight missing either endpoint also emits one row with the error code.
    """
    endpoints = [col("origin"), col("dest")]
    if should_bucket_malformed(on_malformed):
        endpoints.append(when(~all_not_null("origin", "dest"), ERROR_CODE))
    movements = flights.select(*keep, explode(array(*endpoints)).alias("airport"))
    return movements.filter(all_not_null("airport"))


def airport_traffic(
    flights: DataFrame,
    group_cols: Sequence[str] = (),
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Count ``movements`` grouped by ``group_cols`` and airport."""
    movements = explode_flight_endpoints(flights, group_cols, on_malformed)
    return movements.groupBy(*group_cols, "airport").agg(count("*").alias("movements"))


def top_airports(
    flights: DataFrame,
    n: int = 1000,
    ties: TiePolicy = "break",
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Return the ``n`` busiest airports as (airport, movements, rank) rows."""
    traffic = airport_traffic(flights, on_malformed=on_malformed)
    return top_n(traffic, "movements", ["airport"], n, ties)


def airport_pareto(
    flights: DataFrame,
    head_fraction: float = 0.2,
    ties: TiePolicy = "break",
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Summarize in one row the traffic split between the busiest airports (head) and the rest."""
    traffic = airport_traffic(flights, on_malformed=on_malformed)
    tie_resolved = apply_tie_policy(traffic, [], "movements", ["airport"], ties)
    summary = pareto_split(tie_resolved, [], "movements", head_fraction)
    return summary.withColumnRenamed("items", "airports")


def format_pareto_report(
    summary: DataFrame, swapped_labels: bool = False, value_type: str = "double"
) -> DataFrame:
    """Turn an :func:`airport_pareto` summary into six rows: line, label, value.

    ``swapped_labels`` puts the tail under the labels of the head, as earlier reports did.
    """
    column_mapping = _HEAD_TAIL_SWAP if swapped_labels else {}
    lines = [
        struct(
            lit(line_number).cast("long").alias("line"),
            lit(label).alias("label"),
            col(column_mapping.get(column, column)).cast(value_type).alias("value"),
        )
        for line_number, (label, column) in enumerate(PARETO_LINES, start=1)
    ]
    return summary.select(inline(array(*lines)))


def traffic_curve(flights: DataFrame, head_fraction: float = 0.2) -> DataFrame:
    """Return each airport's departures, arrivals, rank, head membership and cumulative share."""
    endpoints = flights.select(
        posexplode(array("origin", "dest")).alias("end", "airport")
    )
    traffic = (
        endpoints.filter(all_not_null("airport"))
        .groupBy("airport")
        .agg(
            count_if(col("end") == 0).alias("departures"),
            count_if(col("end") == 1).alias("arrivals"),
            count("*").alias("movements"),
        )
    )
    return rank_head_tail(traffic, "movements", ["airport"], head_fraction)


def _with_month(flights: DataFrame) -> DataFrame:
    return flights.filter(all_not_null("flight_date")).select(
        "*", schedule.flight_month()
    )


def monthly_top_airports(flights: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` airports per month, with prior calendar month rank and movements."""
    ranked = airport_traffic(_with_month(flights), ["flight_month"]).withColumns(
        {
            "rank": row_number_in_group(
                ["flight_month"], [desc("movements"), "airport"]
            ),
            "share": col("movements")
            / F.sum("movements").over(Window.partitionBy("flight_month")),
        }
    )
    airport_window = Window.partitionBy("airport").orderBy("flight_month")
    is_consecutive = lag("flight_month").over(airport_window) == add_months(
        "flight_month", -1
    )
    previous_month_cols = {
        f"previous_{name}": when(is_consecutive, lag(name).over(airport_window))
        for name in ("rank", "movements")
    }
    return ranked.withColumns(previous_month_cols).filter(col("rank") <= n)


def carrier_network_pareto(flights: DataFrame, head_fraction: float = 0.2) -> DataFrame:
    """Compute each carrier's monthly share of movements at its busiest airports."""
    group_cols = ["carrier", "flight_month"]
    traffic = airport_traffic(
        _with_month(flights).filter(all_not_null("carrier")), group_cols
    )
    summary = pareto_split(traffic, group_cols, "movements", head_fraction)
    return summary.withColumnRenamed("items", "airports").drop("tail_share")


def busiest_airport_pairs(flights: DataFrame, n: int = 1000) -> DataFrame:
    """Return the ``n`` busiest undirected airport pairs, each with its leading carrier.

    ``concentration`` is the Herfindahl-Hirschman index (the sum of squared carrier market
    shares), so 1 is a monopoly.
    """
    pair_cols = ["airport_a", "airport_b"]
    carrier_counts = (
        flights.filter(has_distinct_endpoints() & all_not_null("carrier"))
        .groupBy(
            least("origin", "dest").alias("airport_a"),
            greatest("origin", "dest").alias("airport_b"),
            "carrier",
        )
        .agg(count("*").alias("flown"))
    )
    markets = carrier_counts.groupBy(*pair_cols).agg(
        F.sum("flown").alias("flights"),
        count("*").alias("carriers"),
        min_by("carrier", struct(-col("flown"), "carrier")).alias("leading_carrier"),
        (F.sum(F.pow("flown", 2)) / F.pow(F.sum("flown"), 2)).alias("concentration"),
    )
    return top_n(markets, "flights", pair_cols, n).select(
        *pair_cols, "flights", "rank", "carriers", "leading_carrier", "concentration"
    )


def airport_peak_load(flights: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find each airport's sliding window with the most scheduled movements, earliest on ties."""
    scheduled = flights.filter(schedule.is_scheduled()).withColumn(
        "leaves", schedule.departure_minute()
    )
    departure = struct(col("origin").alias("airport"), col("leaves").alias("minute"))
    arrival = struct(
        when(col("block_minutes") > 0, col("dest")).alias("airport"),
        (col("leaves") + col("block_minutes")).alias("minute"),
    )
    minute_counts = (
        scheduled.select(inline(array(departure, arrival)))
        .filter(all_not_null("airport"))
        .groupBy("airport", "minute")
        .agg(count("*").alias("movements"))
    )
    window_counts = add_sliding_sums(
        minute_counts,
        ["airport"],
        "minute",
        {"load": SumFrame("movements", 0, window_minutes - 1)},
    )
    peak_minute = min_by("minute", struct(-col("load"), "minute"))
    return window_counts.groupBy("airport").agg(
        F.sum("movements").alias("movements"),
        F.max("load").alias("peak_movements"),
        schedule.minute_to_timestamp(peak_minute).alias("peak_start"),
    )
