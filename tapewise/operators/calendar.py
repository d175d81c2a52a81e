"""A calendar of the dates that have ticks, indexed from 0."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from tapewise.functions.bands import Bands


@dataclass(frozen=True)
class Calendar:
    """Dates as days since the Unix epoch. There is one entry per date, so size does not grow with row count."""

    dates: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: Column) -> "Calendar":
        return cls(
            tuple(
                sorted(
                    date
                    for (date,) in df.select(unix_date(date_col)).distinct().collect()
                )
            )
        )

    def __len__(self) -> int:
        return len(self.dates)

    def with_first_day(
        self, df: DataFrame, output_col: str, date_col: str
    ) -> DataFrame:
        """Add the index of the first day on or after ``date_col``, or the calendar's length if there is none."""
        return Bands.of(self.dates).with_band(
            df, output_col, f"unix_date(date(`{date_col}`))", inclusive=False
        )

    def days(self) -> Column:
        """Return all dates as an array column."""
        dates_sql = ", ".join(f"date_from_unix_date({date})" for date in self.dates)
        return expr(f"CAST(array({dates_sql}) AS ARRAY<DATE>)")
