"""Dashboard model: KPI cards and charts over a single table, sharing one set of filters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.reshape import (
    prepend_literal_columns,
    unpivot_measures,
    union_by_name,
)
from millwright.plans.cleaning import with_indicators
from millwright.schemas import LogSpec
from millwright.scratch import materialize, temporary_scratch
from millwright.sinks.warehouse import Warehouse

CARDS = "cards"

Visual = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Selection:
    """The state of a dashboard's slicers. Unset fields apply no filter.

    ``chosen`` holds the slicer column values to filter on, and the date range is inclusive.
    ``as_of`` recomputes the overdue flag of work orders for that date instead of using the stored value.
    """

    chosen: Sequence[str] = ()
    first_day: date | None = None
    last_day: date | None = None
    as_of: date | None = None


@dataclass(frozen=True)
class Dashboard:
    """A dashboard definition.

    ``measures`` defines the KPI cards. Each chart returns a label column followed by measure columns, and
    tables are displayed as is.
    """

    name: str
    log: LogSpec
    slicer: str
    columns: Sequence[str]
    measures: Callable[[], Mapping[str, Column]]
    charts: Mapping[str, Visual]
    tables: Mapping[str, Visual] = field(default_factory=dict)

    def select(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Filter rows by ``selection``, first adding indicators to lightly cleaned input such as a CSV export."""
        if selection.as_of or not set(self.log.columns) <= set(df.columns):
            df = with_indicators(df, self.log, selection.as_of)
        if selection.chosen:
            df = df.filter(F.col(self.slicer).isin(*selection.chosen))
        if selection.first_day:
            df = df.filter(F.col(self.log.date_column) >= F.lit(selection.first_day))
        if selection.last_day:
            df = df.filter(F.col(self.log.date_column) <= F.lit(selection.last_day))
        return df

    def cards(self, df: DataFrame, *names: str) -> DataFrame:
        """Compute the named cards, or all cards by default, as a single row."""
        return df.agg(*self._aggregates(names))

    def cards_by_slicer(self, df: DataFrame) -> DataFrame:
        """Compute the cards for each slicer value, plus a grand total row with ``IS_TOTAL`` set to true."""
        by_slicer_df = df.groupBy(self.slicer).agg(*self._aggregates())
        return union_by_name(
            [
                prepend_literal_columns(by_slicer_df, IS_TOTAL=False),
                prepend_literal_columns(self.cards(df), IS_TOTAL=True),
            ]
        )

    def visuals(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return the DataFrame for each visual, keyed by name."""
        return {
            name: visual(df)
            for name, visual in {
                CARDS: self.cards,
                **self.charts,
                **self.tables,
            }.items()
        }

    def refresh(
        self, df: DataFrame, selection: Selection, warehouse: Warehouse
    ) -> DataFrame:
        """Publish all visuals as ``<dashboard>_<visual>`` tables in a single release and return their metrics."""
        with temporary_scratch(warehouse.spark), warehouse.release(
            self.name
        ) as release:
            visuals = self.visuals(
                materialize(self.select(df, selection).select(*self.columns), self.name)
            )
            written_tables = release.replace_all(
                {f"{self.name}_{name}": visual for name, visual in visuals.items()}
            )
        return self.figures(dict(zip(visuals, written_tables.values())))

    def figures(self, visuals: Mapping[str, DataFrame]) -> DataFrame:
        """Unpivot the cards and charts into a single DataFrame with one row per metric value."""
        label_columns = {CARDS: None} | {
            name: visuals[name].columns[0] for name in self.charts
        }
        return union_by_name(
            prepend_literal_columns(
                unpivot_measures(visuals[name], {"LABEL": label_column}), VISUAL=name
            )
            for name, label_column in label_columns.items()
        )

    def _aggregates(self, names: Sequence[str] = ()) -> list[Column]:
        measures = self.measures()
        return [measures[name].alias(name) for name in names or measures]
