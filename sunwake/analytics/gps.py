"""GPS reports: distance travelled, per-cell grid statistics and stop location clusters."""

from functools import partial

from pyspark.sql import DataFrame

from sunwake.functions.geo import HAS_FIX, great_circle_metres, grid_cell
from sunwake.functions.sql import array, finite_or_null, named
from sunwake.functions.times import DAY_MS, SECOND_MS, floor_to
from sunwake.kernels.geometry import label_tiles
from sunwake.layout import LOGGING_GAP_MS
from sunwake.operators.blocks import with_previous_reading
from sunwake.operators.components import find_component_roots
from sunwake.operators.joins import join_lookup
from sunwake.operators.readings import get_history_readings
from sunwake.sources.scratch import checkpoint_rows

JUMP_METRES_PER_SECOND = 100

# A cell id encodes the grid row and column as one integer in row-major order. Both are offset to be positive.
_CELL_ID_ROW_STRIDE = 2**32
_CELL_ID_OFFSET = 2**30
_TILE_CELLS = 256


def gps_distance(history: DataFrame) -> DataFrame:
    """Sum the metres between consecutive fixes per device and day.

    Segments that imply an implausibly high speed are counted as jumps and excluded from the distance.
    """
    fixes = get_history_readings(history, "lat", "lon").where(HAS_FIX)
    metres = great_circle_metres("previous_lat", "previous_lon", "lat", "lon")
    return (
        with_previous_reading(fixes, LOGGING_GAP_MS, "lat", "lon")
        .selectExpr("*", f"{metres} AS hop")
        .selectExpr(
            "*", f"hop * {SECOND_MS} > {JUMP_METRES_PER_SECOND} * step_ms AS is_jump"
        )
        .groupBy("device_id", *named(day_ms=floor_to("timestamp", DAY_MS)))
        .agg(
            *named(
                fixes="count(*)",
                jumps="count_if(is_jump)",
                metres="sum(if(NOT is_jump, hop, 0))",
            )
        )
    )


def grid_map(history: DataFrame, cells_per_degree: int = 1_000) -> DataFrame:
    """Compute fix and device counts, and the mean speed, motor power and elevation, for each grid cell."""
    signals = ("speed", "motor_power", "elev")
    mean_aggs = {
        f"mean_{signal}": f"avg({finite_or_null(signal)})" for signal in signals
    }
    return (
        get_history_readings(history, "lat", "lon", *signals)
        .where(HAS_FIX)
        .groupBy(
            *named(
                cell_y=grid_cell("lat", cells_per_degree),
                cell_x=grid_cell("lon", cells_per_degree),
            )
        )
        .agg(
            *named(
                readings="count(*)", devices="count(DISTINCT device_id)", **mean_aggs
            )
        )
    )


def stop_places(history: DataFrame, cells_per_degree: int = 2_000) -> DataFrame:
    """Return the grid cells where vehicles stopped, each with its place (its connected component of adjacent cells).

    A place is identified by its southernmost cell, with ties going to the westernmost. History is not deduplicated.
    """
    row, column = (
        f"({grid_cell(axis, cells_per_degree)} + {_CELL_ID_OFFSET}L)"
        for axis in ("lat", "lon")
    )
    stops = history.where(f"{HAS_FIX} AND speed >= 0 AND speed < 1")
    stop_counts = checkpoint_rows(
        stops.groupBy(
            *named(cell=f"{row} * {_CELL_ID_ROW_STRIDE} + {column}"), "device_id"
        ).count()
    )
    cells = _label_connected_cells(
        stop_counts.groupBy("cell").agg(*named(readings="sum(count)"))
    )
    places = (
        stop_counts.join(cells, "cell")
        .groupBy("place")
        .agg(
            *named(
                place_cells="count(DISTINCT cell)",
                place_devices="count(DISTINCT device_id)",
            )
        )
    )

    def decode_cell_id(id_col: str) -> tuple[str, str]:
        return (
            f"int({id_col} div {_CELL_ID_ROW_STRIDE} - {_CELL_ID_OFFSET}) AS {id_col}_y",
            f"int({id_col} % {_CELL_ID_ROW_STRIDE} - {_CELL_ID_OFFSET}) AS {id_col}_x",
        )

    return join_lookup(cells, places, ["place"], "inner").selectExpr(
        *decode_cell_id("cell"),
        "readings",
        *decode_cell_id("place"),
        "place_cells",
        "place_devices",
    )


def _label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add ``place``, the minimum cell id in each cell's connected component.

    The grid is split into tiles that overlap by one cell, and each tile is labelled independently. Only the few
    labels that share an overlap cell need to be merged by the distributed connected-components step.
    """
    tile_offset_mask = (_TILE_CELLS - 1) * (_CELL_ID_ROW_STRIDE + 1)
    tiles = array(
        f"(cell + {offset}) & ~{tile_offset_mask}L"
        for offset in (0, 1, _CELL_ID_ROW_STRIDE, _CELL_ID_ROW_STRIDE + 1)
    )
    neighbour_offsets = [
        dy * _CELL_ID_ROW_STRIDE + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)
    ]
    labelled = checkpoint_rows(
        cells.selectExpr(
            "cell", "readings", f"posexplode(array_distinct({tiles})) AS (copy, tile)"
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(label_tiles, steps=neighbour_offsets),
            "cell long, readings long, copy int, tile long, label long",
        )
    )
    label_edges = labelled.selectExpr("label", "min(label) OVER (PARTITION BY cell)")
    roots = find_component_roots(label_edges).withColumnRenamed("node", "label")
    unique_cells = labelled.where("copy = 0").join(roots, "label", "left")
    return unique_cells.selectExpr("cell", "readings", "nvl(root, label) AS place")
