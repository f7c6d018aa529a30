"""Per-key running aggregates in time order that scale to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairtally.functions.sql import aggregate
from fairtally.plans.joins import lookup_join
from fairtally.plans.limits import SORT_ROWS
from fairtally.plans.running import COMBINE_TEMPLATES
from fairtally.plans.staging import checkpoint, snapshot

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Timelines:
    """Rows ordered by an integer ``time`` column within each key.

    A key with too many rows to sort in one task is split into time slices, and oversized slices
    are split again. Each slice is sorted independently and combined with the carry-over from
    preceding slices. Rows with the same key and time cannot be split, so pre-aggregate them.

    Totals are given as ``name=("sum", "min" or "max", SQL)``. Over an empty window, a sum is 0
    and the others are null.
    """

    sliced: DataFrame
    key: Sequence[str]
    time: str
    has_slices: bool

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], time: str) -> Timelines:
        """Checkpoint the DataFrame and split keys that exceed the sort limit into time slices."""
        max_rows = SORT_ROWS.of(df)
        slice_key = [*key, "_slice"]
        staged = snapshot(df.selectExpr("*", "bigint(NULL) AS _slice"))
        if staged.rows <= max_rows:
            return cls(staged.compact(), key, time, False)

        # Halve both bounds so that their difference cannot overflow.
        span_bits = "length(bin((_high >> 1) - (_low >> 1)))"
        shift_sql = f"greatest(0, {span_bits} - length(bin(_rows DIV {max_rows})) - 1) AS _shift"
        slice_start = expr(
            f"coalesce(greatest(_low, ({time} >> _shift) << _shift), _slice)"
        )
        sliced_df = candidates_df = staged.frame
        while True:
            slice_stats = aggregate(
                candidates_df,
                slice_key,
                _rows="count(*)",
                _low=f"min({time})",
                _high=f"max({time})",
            )
            oversized = slice_stats.filter(f"_rows > {max_rows} AND _low < _high")
            oversized = snapshot(oversized.selectExpr(*slice_key, "_low", shift_sql))
            if not oversized.rows:
                return cls(sliced_df, key, time, sliced_df is not staged.frame)
            sliced_df = lookup_join(sliced_df, oversized, slice_key, "left").withColumn(
                "_slice", slice_start
            )
            sliced_df = sliced_df.drop("_low", "_shift")
            sliced_df = sliced_df if oversized.fits_broadcast else checkpoint(sliced_df)
            candidates_df = sliced_df.filter("_slice IS NOT NULL")

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def through(
        self, within: Sequence[str] = (), **totals: tuple[str, str]
    ) -> Timelines:
        """Add totals up to and including each row's time, partitioned by key and ``within``."""
        return self._running([*self.key, *within], f"ORDER BY {self.time}", totals)

    def before(
        self, tie_breakers: Sequence[str] = (), **totals: tuple[str, str]
    ) -> Timelines:
        """Add totals over the key's preceding rows, ordered by time and then ``tie_breakers``."""
        order_by = ", ".join([self.time, *tie_breakers])
        return self._running(
            self.key, f"ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}", totals
        )

    def after(self, **totals: tuple[str, str]) -> Timelines:
        """Add totals over the key's following rows. Times must be unique within a key."""
        return self._running(
            self.key,
            f"ORDER BY {self.time} DESC {_PRECEDING_ROWS_FRAME}",
            totals,
            "DESC",
        )

    def _running(
        self,
        key: Sequence[str],
        window_spec: str,
        totals: Mapping[str, tuple[str, str]],
        direction: str = "",
    ) -> Timelines:
        df, slice_key = self.sliced, [*key, "_slice"]
        aggregates = {name: f"{fn}({sql})" for name, (fn, sql) in totals.items()}
        if self.has_slices:
            carry_window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY _slice {direction} {_PRECEDING_ROWS_FRAME})"
            carry_exprs = (
                f"{totals[name][0]}({name}) {carry_window} AS _carried_{name}"
                for name in totals
            )
            slice_totals = aggregate(
                df.filter("_slice IS NOT NULL"), slice_key, **aggregates
            )
            df = lookup_join(
                df,
                snapshot(slice_totals.selectExpr(*slice_key, *carry_exprs)),
                slice_key,
                "left",
            )

        def build_total_sql(name: str) -> str:
            slice_sql = f"{aggregates[name]} OVER (PARTITION BY {', '.join(slice_key)} {window_spec})"
            carry_sql = f"_carried_{name}" if self.has_slices else "NULL"
            return f"{COMBINE_TEMPLATES[totals[name][0]].format(carry_sql, slice_sql)} AS {name}"

        return replace(
            self,
            sliced=df.selectExpr(*self.sliced.columns, *map(build_total_sql, totals)),
        )
