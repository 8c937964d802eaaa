"""The four raw text feeds and the parsers that convert their lines to typed events.

Parsing never fails a task. Every line is returned with its typed columns and a rejection `reason`, which is
null for a valid line and otherwise the first of these that applies:

* `empty`: the line is null or contains only padding;
* `short`: too few fields;
* `bad_number`: a numeric field cannot be parsed as its integer type;
* `bad_time`: the timestamp cannot be parsed or is outside the years 1970 to 2099.

Quotes are treated as literal characters and extra fields are ignored.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    rtrim,
    size,
    split,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickweir.functions.text import (
    parse_integer,
    is_blank,
    parse_log_timestamp,
    trim_padding,
)
from clickweir.functions.time import is_valid_epoch_seconds
from clickweir.sources.tables import SCHEMAS, column_names

REJECTED_SCHEMA = "seq bigint, line string, reason string"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


@dataclass(frozen=True)
class Feed(ABC):
    """A raw feed identified by `name`, whose valid lines parse to the schema of the `archive` table."""

    name: str
    archive: str

    @property
    def schema(self) -> str:
        return SCHEMAS[self.archive]

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and `reason` to a batch or streaming DataFrame with a `line` column."""
        fields = col("_fields")
        value_exprs = self._values(fields)
        parsed = lines.withColumn("_fields", self._split(col("line"))).withColumns(
            value_exprs
        )

        seconds = col("_seconds")
        has_missing_fields = size(fields) < self._width
        has_bad_number = reduce(
            or_, [col(name).isNull() for name in self._numbers], lit(False)
        )
        reason = (
            when(
                ~has_missing_fields & ~has_bad_number & is_valid_epoch_seconds(seconds),
                None,
            )
            .when(is_blank(col("line")), "empty")
            .when(has_missing_fields, "short")
            .when(has_bad_number, "bad_number")
            .otherwise("bad_time")
        )

        typed_cols = [name for name in value_exprs if name != "_seconds"]
        ts = when(is_valid_epoch_seconds(seconds), timestamp_seconds(seconds))
        # The generator blocks predicate pushdown, which would otherwise repeat the parsing for each condition.
        return parsed.select(
            *lines.columns,
            inline(array(struct(*typed_cols, ts.alias("ts"), reason.alias("reason")))),
        )

    def events(self, lines: DataFrame) -> DataFrame:
        """Parse `(seq, line)` rows and return the valid ones as typed events."""
        return self.parse(lines).filter(col("reason").isNull()).select(*self.columns)

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines, each with its rejection `reason`."""
        return get_rejected_rows(self.parse(lines))

    @property
    @abstractmethod
    def _width(self) -> int:
        """The minimum number of fields in a valid line."""

    @property
    @abstractmethod
    def _numbers(self) -> list[str]:
        """The names of the columns that must parse as integers."""

    @abstractmethod
    def _split(self, line: Column) -> Column:
        """Split a line into an array of fields."""

    @abstractmethod
    def _values(self, fields: Column) -> dict[str, Column]:
        """Return the typed column expressions by name, with the event time in epoch seconds as `_seconds`."""


@dataclass(frozen=True)
class CsvFeed(Feed):
    """A feed of comma-separated, optionally padded fields in archive column order, ending with epoch seconds."""

    @property
    def _types(self) -> dict[str, str]:
        schema_types = dict(column.split() for column in self.schema.split(","))
        return {
            name: dtype
            for name, dtype in schema_types.items()
            if name not in ("seq", "ts")
        } | {"_seconds": "bigint"}

    @property
    def _width(self) -> int:
        return len(self._types)

    @property
    def _numbers(self) -> list[str]:
        return [name for name, dtype in self._types.items() if dtype != "string"]

    def _split(self, line: Column) -> Column:
        return split(line, ",", self._width + 1)

    def _values(self, fields: Column) -> dict[str, Column]:
        return {
            name: (
                trim_padding(get(fields, i))
                if dtype == "string"
                else parse_integer(get(fields, i), dtype)
            )
            for i, (name, dtype) in enumerate(self._types.items())
        }


@dataclass(frozen=True)
class AccessLogFeed(Feed):
    """A feed of `ip - - dd/MM/yyyy:HH:mm:ss offset method url` lines, split on single spaces into untrimmed fields.

    The offset field is ignored; timestamps are parsed in the time zone `zone`.
    """

    zone: str = "UTC"

    @property
    def _width(self) -> int:
        return 7

    @property
    def _numbers(self) -> list[str]:
        return []

    def _split(self, line: Column) -> Column:
        return split(rtrim(line), " ", self._width + 1)

    def _values(self, fields: Column) -> dict[str, Column]:
        return {
            "ip": get(fields, 0),
            "user_id": lit(""),
            "_seconds": unix_seconds(parse_log_timestamp(get(fields, 3), self.zone)),
            "method": get(fields, 5),
            "url": get(fields, 6),
        }


BEHAVIOR_FEED = CsvFeed("behavior_lines", "behavior_log")
ACCESS_FEED = AccessLogFeed("access_lines", "access_log")
AD_CLICK_FEED = CsvFeed("ad_click_lines", "ad_click_log")
LOGIN_FEED = CsvFeed("login_lines", "login_log")

FEEDS = {
    feed.name: feed for feed in (BEHAVIOR_FEED, ACCESS_FEED, AD_CLICK_FEED, LOGIN_FEED)
}


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of `Feed.parse`."""
    return parsed.filter(col("reason").isNotNull()).select(
        *column_names(REJECTED_SCHEMA)
    )


def raise_if_rejected(rejected: DataFrame, feed: Feed) -> None:
    """Raise `MalformedLineError` for the earliest rejected line, if there is one."""
    first = rejected.orderBy("seq").first()
    if first:
        raise MalformedLineError(
            f"{feed.name}: line {first.seq} is malformed ({first.reason}): {first.line!r:.200}"
        )
