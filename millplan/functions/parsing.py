"""Strict parsers for numbers and dates stored as cell text. Invalid input parses to null."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millplan.functions.quantities import QUANTITY_TYPE
from millplan.functions.times import EPOCH, timestamp_ntz_lit

SCALE = QUANTITY_TYPE.scale
# Spark rounds to this scale when a plan's sums exceed the maximum decimal precision.
MAX_SCALE = 6
# Format option value that infers the format by majority vote over the export's text values.
INFER = "infer"

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}[eE]([+-]?[0-9]++)\z"
_ZERO_MANTISSA_PATTERN = r"\A[+-]?[0.]++[eE]"

_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"

# Descriptions give the size in millimetres as "<thickness> X <width>", with a decimal comma.
_SIZE_PATTERN = r"(?<![0-9,.])([0-9]{1,2}(?:[,.][0-9]+)?) *[xX] *([0-9]{1,4}(?:[,.][0-9]+)?)(?![0-9])"


@dataclass(frozen=True)
class CellFormats:
    """Formats of the quantities and timestamps in a plant's exports."""

    scale: int = SCALE
    """Number of decimal places to keep. Quantities are rounded to this scale before any other processing."""
    time_format: str | None = None
    """Spark datetime pattern for timestamps stored as text, such as ``dd/MM/yyyy``, or ``infer``."""
    number_format: str | None = None
    """Decimal separator of locale-formatted text quantities: ``point``, ``comma`` or ``infer``."""


STANDARD_FORMATS = CellFormats()


def parse_quantity(raw: Column, scale: int = SCALE) -> Column:
    """Parse a number with a decimal point and an optional exponent, rounded to ``scale`` places.

    Ties round away from zero. Decimal commas, trailing signs, ``NaN`` and magnitudes of 10^15 or more
    parse to null.
    """
    if not 0 <= scale <= MAX_SCALE:
        raise ValueError(
            f"Quantities can have 0 to {MAX_SCALE} decimal places, not {scale}."
        )
    text = F.trim(raw)
    decimal_type = DecimalType(QUANTITY_TYPE.precision - SCALE + scale, scale)
    # The cast would expand an exponent such as e-999999999 digit by digit, so first short-circuit
    # exponents that must overflow or underflow for any mantissa of this length.
    exponent = F.regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 1).try_cast("double")
    max_exponent = F.length(text) + decimal_type.precision
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(exponent.isNull(), None)
        .when(text.rlike(_ZERO_MANTISSA_PATTERN) | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, text)
        .try_cast(decimal_type)
    )


def parse_time(raw: Column, time_format: str | None = None) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy`` as a ``timestamp_ntz``.

    If given, ``time_format`` (a Spark datetime pattern without a time zone) is tried first.
    """
    text = F.trim(raw)
    default_parsed = (
        F.when(text.rlike(_ISO_TIME_PATTERN), text)
        .when(
            text.rlike(_DOTTED_DATE_PATTERN),
            F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1"),
        )
        .try_cast("timestamp_ntz")
    )
    return (
        default_parsed
        if time_format is None
        else F.coalesce(parse_time_as(raw, time_format), default_parsed)
    )


def parse_time_as(raw: Column, time_format: str) -> Column:
    """Parse a ``timestamp_ntz`` using a single Spark datetime pattern."""
    # Parse as UTC, because the session time zone would shift a time in the DST gap by an hour.
    utc_timestamp = F.try_to_timestamp(
        F.concat(F.lit("Z|"), F.trim(raw)), F.lit(f"X|{time_format}")
    )
    return timestamp_ntz_lit(EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(
        utc_timestamp
    )


def parse_thickness(description: Column) -> Column:
    """Extract the thickness in millimetres from a material description."""
    return _extract_dimension(description, 1)


def parse_width(description: Column) -> Column:
    """Extract the width in millimetres from a material description."""
    return _extract_dimension(description, 2)


def _extract_dimension(description: Column, group: int) -> Column:
    size = F.translate(
        F.regexp_extract(description, _SIZE_PATTERN, group), ",", "."
    ).try_cast("double")
    return F.when(size > 0, size)
