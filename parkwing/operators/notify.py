"""E-mail notifications rendered as table rows (sender, recipient, subject, html)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing.functions.text import display_time, html_escape, map_url

DEFAULT_LOGO = "https://static.example.org/parkwing/logo.png"
DEFAULT_MAP_BASE = "https://maps.example.org/staticmap"


def _v(c: Column) -> Column:
    return F.coalesce(html_escape(c.cast("string")), F.lit(""))


def render_html(drone: Column, code: Column, time: Column, image: Column, lat: Column,
                lon: Column, logo_url: str, map_base: str) -> Column:
    """HTML body: logo, drone, violation code, time, photo, map, logo; values escaped.

    ``time`` is the compact violation time; a missing one shows as ``unknown``."""
    logo = F.lit(f"<img src='{logo_url}' height='200' alt='logo'>".replace("&", "&amp;"))
    shown_time = F.coalesce(html_escape(display_time(time.cast("string"))), F.lit("unknown"))
    link = _v(map_url(map_base, lat, lon))
    return F.concat(
        F.lit("<html><body>"), logo,
        F.lit("<h1>Parking alert reported by "), _v(drone), F.lit("</h1>"),
        F.lit("<p>Violation code: "), _v(code), F.lit("<br>Violation time: "), shown_time, F.lit("</p>"),
        F.lit("<p><img src='"), _v(image), F.lit("' height='300' width='300' alt='violation photo'></p>"),
        F.lit("<p><img src='"), link, F.lit("' alt='map of the violation'></p>"),
        logo, F.lit("</body></html>"))


def render_notification(df: DataFrame, sender: str, recipient: str, summons: Column,
                        drone: Column, code: Column, time: Column, image: Column, lat: Column,
                        lon: Column, logo_url: str = DEFAULT_LOGO,
                        map_base: str = DEFAULT_MAP_BASE) -> DataFrame:
    """Add ``sender, recipient, subject, html``; subject is ``Alert #`` and the summons."""
    return df.withColumns({
        "sender": F.lit(sender),
        "recipient": F.lit(recipient),
        "subject": F.concat(F.lit("Alert #"), F.coalesce(summons.cast("string"), F.lit(""))),
        "html": render_html(drone, code, time, image, lat, lon, logo_url, map_base),
    })
