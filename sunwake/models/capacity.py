"""Battery capacity estimation by regressing state of charge (SOC) on the amp-hours drawn."""

from pyspark.sql import DataFrame

from sunwake.functions.sql import is_finite, named
from sunwake.functions.times import HOUR_MS
from sunwake.layout import LOGGING_GAP_MS
from sunwake.operators.readings import series_by_timestamp, get_record_readings
from sunwake.operators.series import latest, previous, sum_before


def estimate_pack_capacity(
    records: DataFrame, max_amperes: float = 100, min_soc_span: float = 0.5
) -> DataFrame:
    """Estimate each device's ``capacity_ah`` by least squares, and return it with the latest reported capacity.

    The current is unknown during a logging gap, so each segment between gaps has its own intercept.
    The estimate is null unless SOC falls with use and some segment spans at least ``min_soc_span`` percent.
    """
    readings = get_record_readings(
        records, "soc", "pack_current", "adaptive_total_capacity"
    )
    is_valid = f"soc >= 0 AND soc <= 100 AND abs(pack_current) <= {max_amperes}"
    series, valid_readings = series_by_timestamp(records).staged(
        readings.where(is_valid)
    )
    step_ms = "try_subtract(timestamp, before.timestamp)"
    step_ah = (
        f"(double(pack_current) + before.pack_current) / 2 * {step_ms} / {HOUR_MS}"
    )
    steps = series.scan(
        valid_readings, before=previous("struct(timestamp, pack_current)")
    ).selectExpr("*", f"if({step_ms} <= {LOGGING_GAP_MS}, {step_ah}, null) AS step_ah")
    # The running sum is not reset at gaps; the carried-over total only shifts a segment's intercept.
    cumulative = series.scan(
        steps,
        stretch=latest("if(step_ah IS NULL, timestamp, null)"),
        drawn=sum_before("step_ah"),
    )
    regression_args = "soc, drawn + nvl(step_ah, 0)"
    reported_ms = f"if({is_finite('adaptive_total_capacity')}, timestamp, null)"
    segments = cumulative.groupBy("device_id", "stretch").agg(
        *named(
            readings="count(*)",
            soc_span="double(max(soc)) - min(soc)",
            squares=f"if(any(step_ah != 0), regr_sxx({regression_args}), 0)",
            products=f"if(any(step_ah != 0), regr_sxy({regression_args}), 0)",
            reported_ah=f"max_by(adaptive_total_capacity, {reported_ms})",
        )
    )
    is_estimable = f"sum(products) < 0 AND max(soc_span) >= {min_soc_span}"
    return segments.groupBy("device_id").agg(
        *named(
            readings="sum(readings)",
            stretches="count(*)",
            capacity_ah=f"if({is_estimable}, -100 * sum(squares) / sum(products), null)",
            reported_ah="max_by(reported_ah, if(reported_ah IS NULL, null, stretch))",
        )
    )
