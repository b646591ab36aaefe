"""Carrier settings: how each carrier is priced, converted, merged and re-queued.

Adding a carrier is a change to this table, not to the jobs.

* ``rank``      tie-break order when prices are equal (lower wins)
* ``kind``      ``itemized`` (priced from captured charge lines) or ``flat`` (rate sheet)
* ``fx``        ``base`` (divide by units per USD, round to cents), ``direct`` (multiply by
                USD per unit, unrounded) or ``none``
* ``upsert``    ``merge`` (a success overwrites the charges it has) or ``replace`` (a
                success replaces all charges of the lane)
* ``dialect``   amount dialect of its charge lines
* ``free_days`` free time promised by the carrier, when it is fixed
* ``page_group``, ``page_size``  charge group and container size of charges read from
                pages or snapshots whose layout does not carry them
* ``queue``     refresh policy for successful lanes: ``newest`` first, ``oldest`` first, or
                ``newest_any`` (any past success counts as successful)
"""

CARRIER_SETTINGS = {
    "hapag": {"rank": 1, "kind": "itemized", "fx": "base", "upsert": "merge", "dialect": "hapag", "free_days": "10", "queue": "newest", "page_group": None, "page_size": None},
    "cma": {"rank": 2, "kind": "flat", "fx": "none", "upsert": "merge", "dialect": "cma", "free_days": None, "queue": "oldest", "page_group": None, "page_size": "20ST"},
    "one": {"rank": 3, "kind": "flat", "fx": "none", "upsert": "merge", "dialect": "sheet", "free_days": None, "queue": "oldest"},
    "zim": {"rank": 4, "kind": "flat", "fx": "none", "upsert": "merge", "dialect": "sheet", "free_days": None, "queue": "oldest"},
    "maersk": {"rank": 5, "kind": "itemized", "fx": "direct", "upsert": "replace", "dialect": "maersk", "free_days": "14", "queue": "newest_any", "page_group": "Charges", "page_size": "20DRY"},
}

CARRIERS = tuple(sorted(CARRIER_SETTINGS, key=lambda c: CARRIER_SETTINGS[c]["rank"]))
ITEMIZED = tuple(c for c in CARRIERS if CARRIER_SETTINGS[c]["kind"] == "itemized")
FLAT = tuple(c for c in CARRIERS if CARRIER_SETTINGS[c]["kind"] == "flat")


def setting(carrier: str, name: str):
    return CARRIER_SETTINGS[carrier][name]


def carriers_with(name: str, value) -> tuple[str, ...]:
    return tuple(c for c in CARRIERS if CARRIER_SETTINGS[c][name] == value)
