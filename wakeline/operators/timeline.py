"""Window functions over skewed keys that may be too large for one task.

A standard window sends all rows of a key to one task. Here a hot key is split into consecutive
*slices* at sampled range boundaries, the window runs per slice, and one summary row per slice
propagates values across the boundaries. The result is identical to that of the standard window
for any choice of boundaries, and keys of ordinary size are not split.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.sql import pushdown_barrier
from wakeline.operators.joins import join_null_safe
from wakeline.session import materialize, get_shuffle_partitions

MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 5_000_000
SAMPLES_PER_SLICE = 20
# Limits the boundaries and slice summaries, which are broadcast. Beyond it, slices get longer.
MAX_SLICES = 50_000

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over ``value``, as SQL templates for the four steps of sliced evaluation."""

    value: str
    within_slice: str
    slice_summary: str
    across_slices: str
    together: str


def lag_value(expr: str) -> SlicedWindowFunction:
    """Return ``expr`` from the key's previous row, or null for its first row."""
    return SlicedWindowFunction(
        f"named_struct('value', {expr})",
        "lag({value}) OVER ({window})",
        "max_by({value}, {position})",
        "lag({value}) OVER ({window})",
        "coalesce({own}, {carried}).value",
    )


def lead_value(expr: str) -> SlicedWindowFunction:
    """Return ``expr`` from the key's next row, or null for its last row."""
    return SlicedWindowFunction(
        f"named_struct('value', {expr})",
        "lead({value}) OVER ({window})",
        "min_by({value}, {position})",
        "lead({value}) OVER ({window})",
        "coalesce({own}, {carried}).value",
    )


def running_sum(expr: str) -> SlicedWindowFunction:
    """Return the cumulative sum of ``expr`` per key, including the current row."""
    return SlicedWindowFunction(
        expr,
        f"sum({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        "sum({value})",
        f"sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "coalesce({own}, 0) + coalesce({carried}, 0)",
    )


def running_max(expr: str) -> SlicedWindowFunction:
    """Return the cumulative maximum of ``expr`` per key, including the current row and ignoring nulls."""
    return SlicedWindowFunction(
        expr,
        f"max({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        "max({value})",
        f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "greatest({own}, {carried})",
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in a total order per key. Build one with ``Timeline.of``."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
    ) -> "Timeline":
        """Order each key's rows by the ``order_by`` expressions, ascending with nulls first.

        The ordering must be unique within a key. Without keys, all rows form one sequence. ``df`` is
        read more than once, so it is materialized first; if it already is, pass its row count as ``size``.
        """
        if size is None:
            df = materialize(df)
            size = df.count()
        if not keys:
            df = df.selectExpr("*", "0 AS _whole")
            keys = ["_whole"]
        unsliced = cls(df, keys, order_by, is_cut=False)
        slice_length = _compute_slice_length(
            size, get_shuffle_partitions(df.sparkSession)
        )
        return unsliced._cut(slice_length) if size > slice_length else unsliced

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_whole", "_slice")

    def where(self, condition: str) -> "Timeline":
        return replace(self, frame=self.frame.where(condition))

    def measure(self, **window_functions: SlicedWindowFunction) -> "Timeline":
        """Add a column for each window function."""
        partition_keys = [*self.keys, "_slice"] if self.is_cut else self.keys
        window = _build_window_spec(partition_keys, self.order)
        windowed_df = self.frame.selectExpr(
            "*",
            *(
                f"{fn.within_slice.format(value=fn.value, window=window)} AS _own_{name}"
                for name, fn in window_functions.items()
            ),
        )
        if self.is_cut:
            carryover_df = F.broadcast(self._carried(window_functions))
            windowed_df = join_null_safe(
                windowed_df, carryover_df, partition_keys, "left"
            )
        output_exprs = [
            fn.together.format(
                own=f"_own_{name}", carried=f"_in_{name}" if self.is_cut else "NULL"
            )
            + f" AS {name}"
            for name, fn in window_functions.items()
        ]
        return replace(
            self, frame=windowed_df.selectExpr(*self.frame.columns, *output_exprs)
        )

    @property
    def _position(self) -> str:
        sort_fields = ", ".join(
            f"'term_{i}', {expr}" for i, expr in enumerate(self.order)
        )
        return f"named_struct({sort_fields})"

    def _carried(self, window_functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values that each slice of a split key carries over from the key's other slices."""
        summaries_df = (
            self.frame.where("_slice IS NOT NULL")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    F.expr(
                        fn.slice_summary.format(value=fn.value, position=self._position)
                    ).alias(name)
                    for name, fn in window_functions.items()
                )
            )
        )
        window = _build_window_spec(self.keys, ["_slice"])
        return summaries_df.selectExpr(
            *self.keys,
            "_slice",
            *(
                f"{fn.across_slices.format(value=name, window=window)} AS _in_{name}"
                for name, fn in window_functions.items()
            ),
        )

    def _cut(self, slice_length: int) -> "Timeline":
        """Split keys that have more than about ``slice_length`` rows into numbered slices."""
        stride = min(SAMPLES_PER_SLICE, slice_length)
        sample_df = self.frame.selectExpr(
            *self.keys, f"{self._position} AS _cut"
        ).sample(stride / slice_length, seed=0)
        boundaries_df = (
            sample_df.selectExpr(
                "*",
                f"row_number() OVER ({_build_window_spec(self.keys, ['_cut'])}) AS _place",
            )
            .where(f"_place % {stride} = 0")
            .groupBy(*self.keys)
            .agg(F.expr("sort_array(collect_list(_cut)) AS _cuts"))
        )
        # Collect the boundaries so that every later task, including retries, sees the same ones.
        boundaries_arrow = boundaries_df.toArrow()
        if boundaries_arrow.num_rows == 0:
            return self
        max_boundaries = max(
            len(boundaries) for boundaries in boundaries_arrow["_cuts"]
        )
        broadcast_df = F.broadcast(
            self.frame.sparkSession.createDataFrame(
                boundaries_arrow, boundaries_df.schema
            )
        )
        sliced_df = join_null_safe(
            self.frame, broadcast_df, self.keys, "left"
        ).selectExpr("*", "IF(_cuts IS NULL, NULL, 0) AS _slice")
        # Binary search for the number of boundaries at or before the row.
        for bit in reversed(range(max_boundaries.bit_length())):
            boundary_reached = f"get(_cuts, _slice + {2**bit - 1}) <= {self._position}"
            sliced_df = sliced_df.withColumn(
                "_slice", F.expr(f"_slice + IF({boundary_reached}, {2**bit}, 0)")
            )
        # Block predicate pushdown: a filter on the slice would inline the search expression, which
        # doubles in size at each step.
        sliced_df = sliced_df.selectExpr(
            "* EXCEPT (_cuts, _slice)", pushdown_barrier({"_slice": "_slice"})
        )
        return replace(self, frame=sliced_df, is_cut=True)


def _compute_slice_length(row_count: int, num_partitions: int) -> int:
    """Choose a slice length that gives each task several slices, within the size and count limits."""
    target_length = min(
        MAX_SLICE_ROWS, max(MIN_SLICE_ROWS, row_count // (4 * num_partitions))
    )
    return max(target_length, math.ceil(row_count / MAX_SLICES))


def _build_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
