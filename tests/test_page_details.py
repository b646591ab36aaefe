"""Details of saved pages made up for the test."""

from freightlens.sources.page_details import PageDetails, page_details

PAGE = """<html><style>td {color: red}</style><p class="box quote-notes">Valid  &lt;today&gt; &amp;<br>tomorrow<b> only</b></p>
<dl><dt>Exchange rate as of<dd>2026-02-03</dd><dt>Empty</dt><dd> </dd></dl>
<table><tr><th>Cut-offs</th><th>Date</th><th>Time</th></tr><tr><td>Documentation</td><td>2026-02-04</td><td></td></tr>
<tr><td>Gate</td><td>2026-02-05</td><td>09:30</td></tr></table>
<table><tr><td>no</td><td>heading</td></tr></table><span data-test='offer-transit-hours'>13</span><span data-test=offer-transit-hours>14"""


def test_details_are_named_by_their_place():
    assert PageDetails(PAGE).found == {
        "Notes": "Valid <today> & tomorrow only",
        "Exchange rate as of": "2026-02-03",
        "Cut-offs | Documentation | Date": "2026-02-04",
        "Cut-offs | Gate | Date": "2026-02-05",
        "Cut-offs | Gate | Time": "09:30",
        "offer_transit_time_hours": "13",
    }


def test_pages_without_details_give_no_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>nothing"), (4, PAGE)], "capture_id long, html string")
    found = page_details(pages).collect()
    assert len(found) == 6 and {r.capture_id for r in found} == {4}
