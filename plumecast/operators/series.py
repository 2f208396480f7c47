"""Window computations that stay parallel under heavy key skew."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumecast.functions.sql import with_columns, over, aggregate_by
from plumecast.operators.skew import partition_by
from plumecast.settings import STATION

# Including its overlap, a block stays below the 4096 rows at which a window partition starts to use a sorter.
BLOCK_SIZE = 3840

UP_TO_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
WHOLE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series, and an integer ordering column that is unique within it."""

    keys: tuple[str, ...] = STATION
    position: str = "hour"

    def over(self, frame: str = "") -> str:
        return over(self.keys, self.position, frame)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the series keys, so that subsequent windows need no further shuffle."""
        return partition_by(rows, self.keys)

    def shifted(self, value: str, rows: int) -> str:
        """Return a SQL expression for ``value`` at an offset of ``rows``: a lead if positive, a lag if negative."""
        return f"lead({value}, {rows}) {self.over()}" if rows else value


HOURLY = SeriesSpec()


def apply_in_blocks(
    rows: DataFrame,
    series: SeriesSpec,
    before: int,
    after: int,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    keep_block: bool = False,
) -> DataFrame:
    """Apply a window transform that reads at most ``before`` positions back and ``after`` ahead, block by block.

    Each series is split into overlapping blocks by replicating rows near a boundary into the adjacent block.
    No window partition then holds more than one block, and the result equals that of one window per series.
    ``keep_block`` retains the ``block`` column, so that a per-block aggregation needs no further shuffle.
    """
    position = series.position
    block_ids = f"sequence(floor(({position} - {after}) / {BLOCK_SIZE}), floor(({position} + {before}) / {BLOCK_SIZE}))"
    block_series = SeriesSpec((*series.keys, "block"), position)
    transformed = transform(
        block_series.gather(with_columns(rows, block=f"explode({block_ids})")),
        block_series,
    )
    without_overlap = transformed.filter(f"block = floor({position} / {BLOCK_SIZE})")
    return without_overlap if keep_block else without_overlap.drop("block")


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, str],
    slab: str | None = None,
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each weight, and ``following``, the next row's ``order_by[0]``.

    For groups too large for one task, pass ``slab``, a range-bucket expression that is non-decreasing in the sort
    order. Rows are then summed within each bucket, and only the bucket totals share a window partition. The bucket
    depends only on the row itself, so a retried task sees the same rows.
    """
    if slab is None:
        order_sql = ", ".join(order_by)
        return with_columns(
            rows,
            following=f"lead({order_by[0]}) {over(keys, order_sql)}",
            **{
                f"{name}_so_far": f"sum({expr}) {over(keys, order_sql, UP_TO_HERE)}"
                for name, expr in weights.items()
            },
            **{
                f"{name}_total": f"sum({expr}) {over(keys, order_sql, WHOLE_PARTITION)}"
                for name, expr in weights.items()
            },
        )

    bucketed = with_columns(rows, slab=slab)
    bucket_keys = [*keys, "slab"]
    sum_exprs = {f"slab_{name}": f"sum({expr})" for name, expr in weights.items()}
    bucket_totals = aggregate_by(
        bucketed, bucket_keys, lowest=f"min({order_by[0]})", **sum_exprs
    )
    offsets = add_running_totals(
        bucket_totals, keys, ["slab"], {name: name for name in sum_exprs}
    )
    offsets = with_columns(
        offsets.drop("following"), next_lowest=f"lead(lowest) {over(keys, 'slab')}"
    )
    local_totals = add_running_totals(bucketed, bucket_keys, order_by, weights)
    combined = with_columns(
        local_totals.join(offsets, bucket_keys),
        following="coalesce(following, next_lowest)",
        **{
            f"{name}_so_far": f"{name}_so_far + slab_{name}_so_far - slab_{name}"
            for name in weights
        },
        **{f"{name}_total": f"slab_{name}_total" for name in weights},
    )
    return combined.select(*local_totals.drop("slab").columns)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slab: str | None
) -> DataFrame:
    """Add ``seq``, the zero-based row number within each group, and the group size ``rows_total``."""
    running_counts = add_running_totals(rows, keys, order_by, {"rows": "1L"}, slab)
    return with_columns(running_counts, seq="rows_so_far - 1").drop(
        "rows_so_far", "following"
    )
