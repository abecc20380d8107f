"""Tests for page metric extraction. All inline HTML, including malformed markup, is synthetic."""

import random
import re
from html.parser import HTMLParser

from marketlake.plans import queries
from marketlake.plans.pages import (
    METRIC_LABELS,
    append_page_metrics,
    extract_page_metrics,
)
from tests.support import make_timestamp, rows_of, table

METRIC_COLUMNS = tuple(METRIC_LABELS.values())


class TableRowParser(HTMLParser):
    """Reference parser that collects the cell text of table rows with an id attribute."""

    def __init__(self):
        super().__init__()
        self.rows, self.row, self.in_cell = [], [], False

    def handle_starttag(self, tag, attributes):
        if tag == "tr":
            self.row = []
            if "id" in dict(attributes):
                self.rows.append(self.row)
        elif tag == "td":
            self.row.append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag != "td"

    def handle_data(self, data):
        if self.in_cell and not self.cdata_elem:
            self.row[-1] += data


def parse_reference_metrics(html):
    """Return a page's metric values, or None if any non-empty value is not numeric."""
    parser = TableRowParser()
    parser.feed(html)
    metrics = dict.fromkeys(METRIC_LABELS)
    for name, value, *_ in (row for row in parser.rows if len(row) >= 2):
        if label := next((label for label in metrics if label in name), None):
            number = value.replace(",", "").strip()
            if not re.fullmatch(r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))?", number):
                return None
            metrics[label] = float(number) if number else None
    return tuple(metrics.values())


def make_pages_df(spark, *html_pages, first_id=0, status=200):
    rows = [
        (row_id, "abc", "u", status, make_timestamp(1), html)
        for row_id, html in enumerate(html_pages, first_id)
    ]
    return table(spark, "metric_pages", *rows)


def generate_random_page(rng):
    decoy_row = "<tr id=x><td>EPS</td><td>666</td></tr>"
    noise = [
        "",
        "",
        "\n",
        f"<!-- {decoy_row} <script> -->",
        f"<SCRIPT a='>'>'{decoy_row}'</Script >",
    ]
    noise += ["<br/>", f'<a title="{decoy_row}"></a>', "<track id=1>"]
    row_tags = ["<tr id=a>", "<TR\nclass='x' ID = \"1\">", "<tr id>", '<tr a=">"id="">']
    row_tags += ["<tr b=' id=1'>"]
    row_tags += [
        "<tr>",
        "<tr data-id=1>",
        "<tr idx=1>",
        "<tr class=id>",
        "<tr a=it's id=2>",
    ]
    cell_tags = [
        "<td>",
        "<TD title='a > b'>",
        "<td id=c colspan=2>",
        "<th>EPS</th><td >",
    ]
    labels = [
        "EPS",
        "eps",
        "P&#47;E",
        "P&sol;B",
        "<b>BV</b>PS",
        "P/E by EPS",
        "1 < P/B",
        "other",
    ]
    values = [
        "1,234.5",
        "&nbsp;<i>-2</i>\n",
        "",
        ".5",
        "&#51;",
        "7",
        "8",
        "9",
        "10",
        "--",
    ]

    def make_cell(texts):
        return f"{rng.choice(cell_tags)}{rng.choice(noise)}{rng.choice(texts)}</td>"

    def make_row():
        cells = [make_cell(labels), make_cell(values), make_cell(values)][
            : rng.choice([1, 2, 2, 3])
        ]
        return f"{rng.choice(noise)}{rng.choice(row_tags)}{''.join(cells)}</tR>"

    return f"<!DOCTYPE html><table>{''.join(make_row() for _ in range(rng.randrange(9)))}</table>"


def test_extraction_matches_reference_parser_on_delivered_pages(spark, delivery):
    pages = delivery.sql(
        "SELECT DISTINCT row_id, ticker, html FROM metric_pages WHERE http_status = 200"
    )
    expected = [
        (row_id, ticker.upper(), *metrics)
        for row_id, ticker, html in rows_of(pages)
        if html is not None and (metrics := parse_reference_metrics(html))
    ]
    assert rows_of(queries.page_metrics_append(spark, delivery.folder)) == expected


def test_extraction_matches_reference_parser_on_fuzzed_markup(spark):
    rng = random.Random(11)
    html_pages = [generate_random_page(rng) for _ in range(1500)]
    expected = [
        (row_id, *metrics)
        for row_id, html in enumerate(html_pages)
        if (metrics := parse_reference_metrics(html))
    ]
    extracted_df = extract_page_metrics(make_pages_df(spark, *html_pages)).filter(
        "failure IS NULL"
    )
    assert rows_of(extracted_df, "row_id", *METRIC_COLUMNS) == expected


def test_extracts_metric_from_long_or_malformed_pages(spark):
    row = "<tr id=1><td>EPS</td><td>5</td></tr>"
    long_pages = [
        "<p>text</p>" * 100_000 + row,
        "<p " + "a='b' " * 100_000 + ">" + row,
        "<!--" + "-" * 500_000 + "-->" + row,
        row + "<a b='" * 50_000,
        row + "<tr <td <script " * 50_000,
    ]
    assert (
        rows_of(extract_page_metrics(make_pages_df(spark, *long_pages)), "eps")
        == [(5.0,)] * 5
    )


def test_append_page_metrics_is_idempotent_and_reports_failures(spark, lake, caplog):
    valid_html, invalid_html = (
        f"<tr id=1><td>P/E</td><td>{value}</td></tr>" for value in ("7", "NaN")
    )
    append_page_metrics(make_pages_df(spark, valid_html), lake)
    unavailable_df = make_pages_df(spark, valid_html, first_id=4, status=503)
    second_batch_df = make_pages_df(
        spark, valid_html, valid_html, invalid_html, None
    ).union(unavailable_df)

    report = append_page_metrics(second_batch_df, lake)

    assert rows_of(report.facts.rows, "row_id", "ticker", "pe") == [
        (0, "ABC", 7),
        (1, "ABC", 7),
    ]
    expected_failures = [(2, "not_a_number"), (3, "no_content"), (4, "http_503")]
    assert rows_of(report.failed_pages, "row_id", "failure") == expected_failures
    assert "3 of 5 pages failed" in caplog.text
