"""Text expressions for raw log lines and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    right,
    substring_index,
    try_to_timestamp,
    when,
)

# All code points through U+0020: control characters, tabs, line endings and the space.
PADDING_CHARS = "".join(map(chr, range(0x21)))

STATIC_FILE_EXTENSIONS = ("css", "js", "ico", "png", "jpg", "gif", "svg")


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing padding characters from `text`."""
    return btrim(text, lit(PADDING_CHARS))


def is_blank(text: Column) -> Column:
    """Return whether `text` is null, empty or contains only padding characters."""
    return text.isNull() | ~text.rlike(r"[^\x00-\x20]")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an ASCII integer with optional sign and padding. Return null on invalid input or overflow."""
    # Spark's cast accepts the same format, except that it also treats DEL (0x7F) as padding.
    return when(~text.contains("\x7f"), text.try_cast(data_type))


def parse_log_timestamp(text: Column, time_zone: str = "UTC") -> Column:
    """Parse a timestamp in strict `dd/MM/yyyy:HH:mm:ss` format in `time_zone`. Return null if it is invalid."""
    parsed = try_to_timestamp(
        concat(text, lit(f" {time_zone}")), lit("dd/MM/yyyy:HH:mm:ss VV")
    )
    return when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}(:[0-9]{2}){3}\z"), parsed)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def is_content_page(page: Column) -> Column:
    """Return whether `page` is a non-empty path without a static file extension."""
    suffix = right(page, lit(1 + max(map(len, STATIC_FILE_EXTENSIONS))))
    return (page != "") & ~suffix.rlike(
        rf"(?i)\.({'|'.join(STATIC_FILE_EXTENSIONS)})\z"
    )
