"""Text helpers: compact times, dates, white space, HTML escaping and map links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON and Java regexes treat as white space around a value.
_WS = r"\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def normalized_key(c: Column) -> Column:
    """Trimmed and upper-cased; empty becomes null.  Used for plates and states."""
    s = F.upper(strip_ws(c))
    return F.when(s != "", s)


def display_time(c: Column) -> Column:
    """``0752A`` as ``07:52 AM``: characters 1-2, ':', 3-4, ' ', 5, 'M', by position only."""
    return F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 2), F.lit(" "),
                    F.substring(c, 5, 1), F.lit("M"))


def hour_of_day(c: Column) -> Column:
    """Hour 0-23 of a strict ``hhmmA``/``hhmmP`` time (either case); null when invalid."""
    valid = c.rlike(r"^(0[1-9]|1[0-2])[0-5][0-9][AaPp]\z")
    hh = F.substring(c, 1, 2).cast("int")
    pm = F.upper(F.substring(c, 5, 1)) == "P"
    hour = F.when(pm, F.when(hh == 12, 12).otherwise(hh + 12)).otherwise(
        F.when(hh == 12, 0).otherwise(hh))
    return F.when(F.coalesce(valid, F.lit(False)), hour)


def minute_of_day(c: Column) -> Column:
    """Minute 0-1439 of a strict ``hhmmA``/``hhmmP`` time (either case); null when invalid."""
    hour = hour_of_day(c)
    return F.when(hour.isNotNull(), hour * 60 + F.substring(c, 3, 2).try_cast("int"))


def us_date(c: Column) -> Column:
    """A real calendar date written ``MM/DD/YYYY``; null for anything else."""
    ok = F.coalesce(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.lit(False))
    return F.when(ok, F.try_to_date(c, "MM/dd/yyyy"))


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes for HTML text and attributes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


# Query string of the static map image: zoom, scale, size, map type and format, then a
# mid-size red marker whose label is empty (%7C is an encoded '|').
MAP_QUERY = ("&zoom=16&scale=1&size=600x300&maptype=roadmap&format=png&visual_refresh=true"
             "&markers=size:mid%7Ccolor:0xff0000%7Clabel:%7C")


def map_url(base: str, lat: Column, lon: Column) -> Column:
    """Static-map link centred on ``lat,lon`` with a marker there; null if either is null.

    ``lat`` and ``lon`` may be doubles or number text; no access key is added."""
    lat_t, lon_t = lat.cast("string"), lon.cast("string")
    return F.concat(F.lit(base), F.lit("?center="), lat_t, F.lit(","), lon_t,
                    F.lit(MAP_QUERY), lat_t, F.lit(","), lon_t)
