"""Location keys parsed from the sensor id ``<site>-<kind>-<room>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Building letters that are merged into one building: after the digits are removed
# from a room token, these values map to the building code on the right.
BUILDING_ALIASES = {
    "ama": "am", "amb": "am",
    "ba": "b", "bb": "b",
    "eu": "e",
    "fa": "f", "fu": "f",
    "lia": "li", "lib": "li", "lie": "li", "liu": "li",
    "mu": "m",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def room_number(device_id: str | Column = "device_id") -> Column:
    """The text after the last ``-`` of the sensor id, exactly as written."""
    return F.substring_index(_col(device_id), "-", -1)


def site(device_id: str | Column = "device_id") -> Column:
    """The site code: the text before the first ``-`` of the sensor id."""
    return F.substring_index(_col(device_id), "-", 1)


def building_name(room: str | Column = "room_number") -> Column:
    """The room token without digits, with aliased building letters merged."""
    letters = F.regexp_replace(_col(room), "[0-9]", "")
    mapping = F.create_map(*[F.lit(x) for kv in BUILDING_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, letters), letters)


def floor_label(room: str | Column = "room_number", compat: bool = False) -> Column:
    """Dashboard floor label: ``Etage EU`` for ``eu`` rooms, else ``Etage`` plus the
    room's second character.  ``compat=True`` labels ``eu`` rooms ``Etage u`` too."""
    r = _col(room)
    plain = F.concat(F.lit("Etage "), F.substring(r, 2, 1))
    if compat:
        return plain
    return F.when(r.startswith("eu"), F.lit("Etage EU")).otherwise(plain)


def floor_prefix(room: str | Column = "room_number") -> Column:
    """``eu``, or ``e`` plus a digit, from the start of the room token; null otherwise."""
    r = _col(room)
    return (
        F.when(r.startswith("eu"), F.lit("eu"))
        .when(r.rlike("^e[0-9]"), F.substring(r, 1, 2))
    )
