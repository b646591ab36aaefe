"""Six routes worked out by hand, from sheets and quotes to client prices. All rows are made up."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from freightlens.operators import explain
from freightlens.plans.comparison import PricingRun
from freightlens.sources.tables import Tables

AS_OF = datetime(2026, 3, 10, 4)
ROUTES = [  # route, origin, destination, import, special, granite, markup
    ("1", "Santos", "Lisbon", None, None, None, None),
    ("2", "Santos", "Miami", "1", None, None, None),
    ("3", "Suape", "Lisbon", None, "x", None, None),
    ("4", "Vitoria", "Lisbon", None, None, "1", "250"),
    ("5", "Vitoria", "Genoa", None, None, "0", "-5"),
    ("6", "Santos", "Oslo", None, None, None, None),
]
FLAT = [  # carrier, route, price, transit, free time, destination terminal charge
    ("cma", "3", "900", None, "21.0", "1.234,50 usd"),
    ("cma", "3", "950", "26", "7", None),
    ("one", "3", "960", "24", "14", None),
    ("zim", "4", "800", "30 days", "7", "R$ 900"),
    ("one", "5", "700", "28", "on request", "EUR 180"),
    ("zim", "5", "0", None, None, None),
]
OCEAN = ("Freight Charges", "Ocean Freight")
TERMINAL = ("Import Surcharges", "Terminal Handling Charge Dest.")
QUOTES = [  # carrier, route, age in hours, transit, charges
    ("hapag", "1", 1, "20", [(*OCEAN, "1000"), ("Freight Surcharges", "Fuel", "100"), ("Export Surcharges", "Seal", "50"),
                             ("Import Surcharges", "Port", "40"), (*TERMINAL, "200")]),
    ("maersk", "1", 1, "22 days", [("Charges", "Basic Ocean Freight", "USD 1,050.00"),
                                   ("Charges", "Emission Surcharge for SPOT Bookings", "USD 50.00")]),
    ("hapag", "2", 48, "15", [(*OCEAN, "1500"), ("Import Surcharges", "Port", "60"), (*TERMINAL, "300")]),
    ("maersk", "2", 1, "18 days", [("Charges", "Basic Ocean Freight", "USD 1,400.00"), ("Charges", "Import Service", "USD 100.00"),
                                   ("Charges", "Terminal Handling Service - Destination", "USD 250.00")]),
    ("hapag", "3", 49, "19", [(*OCEAN, "500")]),
]


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return pricing_run(spark, Tables(spark, small_dir), QUOTES)


def pricing_run(spark, landed, quotes):

    def table(name, rows):
        schema = getattr(landed, name).schema
        return spark.createDataFrame([tuple(row.get(column) for column in schema.names) for row in rows], schema)

    names = ("route_id", "origin", "destination", "import_flag", "special_flag", "granite_flag", "granite_markup")
    routes = [dict(zip(names, row, strict=True)) | {"row_no": i} for i, row in enumerate(ROUTES)]
    places = {row[0]: row[1:3] for row in ROUTES}
    lanes, captures, lines = [], [], []
    for i, (carrier, route, age, transit, charges) in enumerate(quotes):
        origin, destination = places[route]
        lane = {"carrier": carrier, "origin": origin, "destination": destination}
        key = f"{origin}{'|' if carrier == 'maersk' else '-'}{destination}"
        at = AS_OF - timedelta(hours=age)
        lanes.append(lane | {"route_id": route, "row_no": i})
        captures.append(
            lane | {"capture_id": i, "lane_key": key, "captured_at": at, "landed_at": at, "status": "success", "transit_time": transit}
        )
        for n, (group, name, amount) in enumerate(charges):
            size = "20DRY" if carrier == "maersk" else "20STD"
            line = {"capture_id": i, "line_no": n, "lane_key": key, "charge_group": group, "charge_name": name}
            lines.append(line | {"size": size, "currency": "USD", "amount": amount})
    flat = ("carrier", "route_id", "price", "transit_time", "free_time", "dthc")
    rates = [dict(zip(flat, row, strict=True)) | {"row_no": i} for i, row in enumerate(FLAT)]
    tables = SimpleNamespace(
        route_sheet=table("route_sheet", routes),
        lane_sheet=table("lane_sheet", lanes),
        rate_sheet=table("rate_sheet", rates),
        quote_captures=table("quote_captures", captures),
        charge_lines=table("charge_lines", lines),
        charge_rules=landed.charge_rules,
        fx_payloads=landed.fx_payloads,
    )
    return PricingRun(tables, as_of=AS_OF)


def test_comparison(run):
    carriers = ("hapag", "cma", "one", "zim", "maersk")
    found = {
        row.route_id: (*(None if row[c] is None else float(row[c]) for c in carriers), row.best_carrier)
        for row in run.comparison.collect()
    }
    assert found == {
        "1": (1100, None, None, None, 1100, "hapag"),  # a tie goes to hapag
        "2": (1560, None, None, None, 1500, "maersk"),  # import charges count
        "3": (None, 950, 960, None, None, "cma"),  # a quote of 49 hours has expired
        "4": (None, None, None, 800, None, "zim"),
        "5": (None, None, 700, 0, None, "one"),  # a price of 0 never wins
        "6": (None, None, None, None, None, None),
    }


def test_client_lists(run):
    found = {
        (row.list_name, row.route_id): (row.price and float(row.price), row.transit_time, row.dthc)
        for row in run.price_lists.collect()
    }
    standard = {
        "1": (1200, "20 days", "200 USD"),
        "2": (1600, "18 days", "250 USD"),
        "3": (1050, "26 days", "1234.5 USD"),
        "6": (None, None, None),
    }
    expected = {("standard", route): row for route, row in standard.items()}
    expected |= {("special", route): standard[route] for route in ("1", "3")}
    expected |= {("granite", "4"): (1050, "30 days", None), ("granite", "5"): (900, "28 days", "180 EUR")}
    assert found == expected


def test_breakdown_adds_up_to_the_best_price(run):
    lanes = explain.winning_lanes(run.comparison, run.prices)
    found = {}
    for row in explain.price_breakdown(run.comparison, lanes, run.quotes, run.t.charge_rules).collect():
        found.setdefault(row.route_id, set()).add((row.carrier, row.category, row.charge_name, float(row.amount)))
    assert found == {
        "1": {("hapag", "ocean", "Ocean Freight", 1000), ("hapag", "freight", "Fuel", 100)},
        "2": {("maersk", "ocean", "Basic Ocean Freight", 1400), ("maersk", "import", "Import Service", 100)},
        "3": {("cma", "flat", "Flat rate", 950)}, "4": {("zim", "flat", "Flat rate", 800)}, "5": {("one", "flat", "Flat rate", 700)},
    }


def test_charges_kept_from_older_quotes(spark, small_dir):
    """Route 1 keeps an old surcharge that costs hapag the win; route 2's old one is quoted again."""
    older = [("hapag", "1", 30, "20", [("Freight Surcharges", "Congestion", "45"), ("Freight Surcharges", "Fuel", "300")]),
             ("hapag", "2", 90, "20", [("Import Surcharges", "Port", "500")])]
    run = pricing_run(spark, Tables(spark, small_dir), [*older, *QUOTES])
    totals = explain.latest_lane_totals(run.quotes, run.t.charge_rules)
    found = explain.retained_charge_impact(run.comparison, run.lanes, totals, run.expiry).collect()
    assert [(r.route_id, int(r.hapag), r.best_carrier, int(r.latest_hapag), r.latest_best_carrier, r.winner_changes) for r in found] == [
        ("1", 1145, "maersk", 1100, "hapag", True)
    ]
