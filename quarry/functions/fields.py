"""Field-level cleaning steps: keys, fixed-position slices, coordinates, range labels,
pattern and tag flags, multi-format timestamps and null-propagating measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_key(parts: Sequence[tuple[object, int]], sep: str = "") -> Column:
    """Zero-pad each part to its width and join them; a longer part is never truncated."""
    padded = []
    for c, width in parts:
        text = _col(c).cast("string")
        padded.append(F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0"))
    return F.concat_ws(sep, *padded) if sep else F.concat(*padded)


def slice_field(c, start: int, stop: int | None = None) -> Column:
    """Python-style ``text[start:stop]`` on code points; negative positions count from the end."""
    text = _col(c)
    n = F.length(text)
    begin = F.lit(start) if start >= 0 else F.greatest(n + start, F.lit(0))
    if stop is None:
        end = n
    elif stop >= 0:
        end = F.least(F.lit(stop), n)
    else:
        end = F.greatest(n + stop, F.lit(0))
    length = F.greatest(end - begin, F.lit(0))
    return F.when(text.isNotNull(), F.substring(text, begin + 1, length))


def extract_coordinates(c) -> tuple[Column, Column]:
    """Latitude and longitude from a ``(lat, lon)`` pair inside an address; NULL when absent."""
    pattern = r"\((-?\d+(?:\.\d+)?),\s*(-?\d+(?:\.\d+)?)\)"
    lat = F.regexp_extract(_col(c), pattern, 1)
    lon = F.regexp_extract(_col(c), pattern, 2)
    return F.when(lat != "", lat.try_cast("double")), F.when(lon != "", lon.try_cast("double"))


def range_label_to_number(c, mapping: dict[str, float]) -> Column:
    """Whole-value lookup of range labels (after trimming); other numbers pass through, text gives NULL."""
    text = F.trim(_col(c).cast("string"))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in (kv[0], float(kv[1]))])
    return F.coalesce(F.try_element_at(lookup, text), text.try_cast("double"))


def flag_pattern(c, regex: str) -> Column:
    """Case-sensitive regular-expression flag; NULL text stays NULL."""
    return _col(c).rlike(regex)


def flag_any_tag(tags, wanted: Sequence[str]) -> Column:
    """1 when any element of the tag array is wanted, else 0 (an empty or NULL array gives 0)."""
    hit = F.arrays_overlap(_col(tags), F.array(*[F.lit(t) for t in wanted]))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def parse_timestamps(c, formats: Sequence[str]) -> Column:
    """Text to ``timestamp_ntz`` by the first format that parses; no match gives NULL."""
    text = _col(c)
    tries = [F.to_timestamp_ntz(F.try_to_timestamp(text, F.lit(fmt)).cast("string")) for fmt in formats]
    return F.coalesce(*tries)


def ratio(numerator, denominator, zero_as_one: bool = False) -> Column:
    """Null-propagating ratio; a zero denominator gives NULL, or counts as 1 when asked."""
    den = _col(denominator).cast("double")
    if zero_as_one:
        den = F.when(den == 0, F.lit(1.0)).otherwise(den)
    return F.try_divide(_col(numerator).cast("double"), den)


def percent_label(value, decimals: int = 2) -> Column:
    """A number as a percent label such as ``12.50%``; NULL stays NULL."""
    v = _col(value)
    return F.when(v.isNotNull(), F.concat(F.format_string(f"%.{decimals}f", v), F.lit("%")))
